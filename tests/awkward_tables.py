"""Generate small input tables dominated by edge cases.

All pages, URLs and archives are synthetic, and the malformed ones are intentional. Values are
sampled from small pools, so duplicate keys, timestamp ties and name collisions are frequent.
"""

import random
import zipfile
from datetime import datetime, timedelta

from landfall.sources.ledgers import LEGACY_COLUMN_MAPPING
from tests.support import link, page, response, build_zip

DATASOURCES = ["census", "Census", "saúde 100%", "007", "", "idle", "unconfigured"]
NAMES = ["Data", "data", "Data ", "", "é", "é", "\U0001f4c1", "Ａ", "<b>Data</b>"]
URLS = [
    *[f"https://h{n % 3}.example/{n}/f{n % 9}.csv" for n in range(14)],
    *[f"https://h{n % 3}.example:8443/a{n}.zip" for n in range(22)],
    "https://h.example/a.csv.zip",
    "https://h.example/x.csv/",
    "https://h.example/é 1.csv?as=.zip",
    "https://h.example/A.ZIP",
    "https://h.example/foozip",
    "f1.csv",
    "",
]
MEMBERS = [
    *[f"{folder}f{n}.csv" for n in range(9) for folder in ("", "d/")],
    *["X.CSV", "read.txt", "csv", "d/csv", "a.csv.bak", "d/", "d.csv/", "../up.csv"],
    *["back\\slash.csv", "relação.csv", "a.pdf", "no_dot", "line.csv\n", "a.cſv"],
]
TEXTS = [
    b"",
    b"a;b\n1;2\n",
    b"A,B\r\n1,2\r\n\r\n1,2,3",
    b"\xef\xbb\xbfa|b\n\xc3\xa9|\n",
    b"\xef\xbb\xbf",
    b"\xc9;b\n\xe9;2\n",
    b"\xc3\x89;b\n\xe9;2\n",
    b'a\tb\r"x\ty"\t"say ""hi"""z"\r"open\nend',
    b'\n\na,b;c\n""\n;\n',
    b"prose only\r\r\n",
    b"a;b\n\x00",
    b" \r\n<!DOCTYPE HTML><p>gone",
    b"%PDF-1.7",
]
# One timestamp falls in the daylight saving time gap of the test session's time zone.
DAYS = [
    datetime(2023, 11, 30, 23, 59),
    datetime(2024, 1, 5),
    datetime(2024, 3, 10, 1, 59),
]
SECONDS = [0, 0, 30, 60, 119.999999, 120, 240, 359, 3600, 3600.000001, 3720, 9000]


def generate_edge_case_tables(seed):
    gen = _AwkwardTableGenerator(seed)
    downloads = [gen.response(n) for n in range(260)]
    ledger = gen.with_copies([gen.record() for _ in range(130)])
    return {
        "datasources": [
            {
                "datasource": name,
                "catalog_url": "https://h.example/",
                "active": name != "idle",
            }
            for name in [*DATASOURCES[:-1], "unused"]
        ],
        "catalog_pages": [gen.page(n) for n in range(110)],
        "link_queue": gen.with_copies([gen.link(n) for n in range(260)]),
        "downloads": downloads,
        "redirects": gen.redirects(),
        "file_ledger": ledger,
        "legacy_ledger": [gen.legacy_record() for _ in range(12)],
        "ledger_updates": gen.with_copies(
            [{"update_id": n, **gen.record()} for n in range(90)]
        ),
        "bronze_objects": gen.objects(ledger),
    }


class _AwkwardTableGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def url(self, skip=0):
        """Sample a URL, returning the same hot key about a third of the time.

        Every fifth URL, starting at index ``skip``, is excluded from the remaining samples.
        """
        candidates = [url for n, url in enumerate(URLS) if n % 5 != skip]
        return URLS[14] if self.random() < 0.33 else self.choice(candidates)

    def time(self):
        return self.choice(DAYS) + timedelta(seconds=self.choice(SECONDS))

    def status(self):
        return self.choice([200] * 9 + [404, 206, None])

    def archive(self, depth=0):
        members = [
            (self.choice(MEMBERS), self.choice(TEXTS[:4]))
            for _ in range(self.randrange(7))
        ]
        if depth < 3 and self.random() < 0.3:
            members.append(
                (self.choice(["in.zip", "d/IN.ZIP"]), self.archive(depth + 1))
            )
        damaged_positions = [pos for pos in range(len(members)) if self.random() < 0.15]
        method = self.choice([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
        content = build_zip(*members, damage=damaged_positions, method=method)
        return content[:-15] if self.random() < 0.1 else content

    def response(self, response_id):
        url = self.url(skip=1)
        is_archive = ("zip" in url.lower()) != (self.random() < 0.1)
        content = self.archive() if is_archive else self.choice(TEXTS)
        return response(
            response_id, url, self.maybe(content), self.status(), self.time()
        )

    def link(self, link_id):
        name = self.maybe(self.choice(NAMES))
        return link(
            link_id, self.url(skip=2), name, self.choice(DATASOURCES), self.time()
        )

    def record(self):
        values = {
            "url": self.url(skip=3),
            "display_name": self.choice(NAMES[:5]),
            "source": self.choice(["portal", ""]),
            "downloaded_at": self.time(),
            "filename": self.choice(MEMBERS).rpartition("/")[2],
            "datasource": self.choice(DATASOURCES),
        }
        return {name: self.maybe(value) for name, value in values.items()}

    def legacy_record(self):
        record = self.record()
        return record | {old: record[new] for old, new in LEGACY_COLUMN_MAPPING.items()}

    def markup(self):
        url, name = self.url(), self.choice(NAMES)
        anchor = f'<a href="{url}">{name}</a>'
        return self.choice(
            [
                *[anchor] * 8,
                f"<A\n class=x HREF = '{url}' >{name}</A >",
                f'<a title="a > b" data-href="https://h.example/no.zip" href="{url}">{name}</a>',
                f'<a href="/out?u={url.replace("/", "&#x2F;")}&amp;t=1">{name}</a>',
                f"<a href={url.replace(' ', '')}>{name}</a>",
                f'<a href="{url}">\n{name}</a>',
                f'<a href="{url}">{name}<!-- </a><a href="{url}"> --></a>',
                f'<a href="{url}">{name}',
                f"<!-- {anchor} --><script>x = '{anchor}'</script><STYLE>/* {anchor} */</STYLE>",
                f"<abbr href='{url}'>x</abbr><img alt='{anchor}'></a><a name=top></a> 1 < 2",
            ]
        )

    def page(self, page_id):
        html = "".join(self.markup() for _ in range(self.randrange(8)))
        page_url = f"https://h.example/p{max(0, self.randrange(-15, 30))}"
        datasource = self.choice(DATASOURCES)
        return page(
            page_id, self.maybe(html), datasource, self.status(), page_url, self.time()
        )

    def objects(self, ledger):
        keys = {
            f"bronze/portal/{row['datasource']}/{row['filename']}"
            for row in ledger[::2]
        }
        keys |= {"stray.csv", "bronze/portal/a.txt", "bronze/portal/census/d/a.CSV"}
        return [
            {
                "object_key": key,
                "modified_at": self.time(),
                "content": self.choice(TEXTS),
            }
            for key in sorted(keys)
        ]

    def redirects(self):
        def build_chain(prefix, length, final_target):
            urls = [f"{prefix}{n}" for n in range(length)]
            return zip(urls, [*urls[1:], final_target])

        hops = [
            *build_chain("long", 45, URLS[0]),
            *build_chain("cut", 32, None),
            *build_chain("ring", 30, "ring0"),
            *build_chain("wide", 31, "wide0"),
            *build_chain("lasso", 33, "lasso31"),
            *[(f"old{n}", "notice") for n in range(60)],
            *[(self.choice(URLS), self.maybe(self.url())) for _ in range(30)],
            ("self", "self"),
        ]
        return [
            {
                "hop_id": hop_id,
                "url": url,
                "target_url": target,
                "status": self.choice([301] * 9 + [308, 308, 302]),
                "seen_at": self.time(),
            }
            for hop_id, (url, target) in enumerate(hops)
        ]
