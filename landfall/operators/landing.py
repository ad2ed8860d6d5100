"""Plan which files to land for a set of links, and extract only those.

The first pass validates the response bodies and emits only metadata, which is used to resolve key
conflicts. The second pass extracts the selected files in the tasks that write them, so extracted
content is never staged or shuffled and rejected files are never written.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall import reasons
from landfall.functions.names import DATA_MEMBER, SOURCE, basename, object_key
from landfall.operators.archives import (
    VERIFIED_FILE_COLUMNS,
    routed_by_url,
    unpack_verified,
    verify_members,
)
from landfall.operators.bodies import get_bodies_to_verify, get_bodies_to_unpack
from landfall.operators.joins import hint_build_side, lookup, prefilter_by_keys
from landfall.operators.keyed import first_per_key, last_per_key
from landfall.operators.rejects import accepted, raise_on_reject, with_reason
from landfall.operators.responses import get_latest_response_ids
from landfall.operators.skip import LINK_ORDER
from landfall.runtime.sizes import Measured, measured_checkpoint


@dataclass(frozen=True)
class LandingRules:
    """Configuration for which files a job lands and how it resolves key conflicts.

    Attributes:
        job: stored with each file as ``landed_by``.
        overwrite: if true, the last candidate wins and replaces any existing file. Otherwise the
            first candidate wins, and only if the key does not exist yet.
        order: the link columns that order the candidates.
        members: the rule that selects an archive's members.
        ledger_keys: the ledger's merge keys. If they include ``filename``, every archive member
            gets a record; otherwise only the last one does.
        route: classifies a response as a plain file, an archive or a reject.
        path_table: a table to read responses from instead of the downloads table. It stores the
            ``path`` of each body in place of its ``content``, so a body may be of any size.
        strict: fail before landing anything if a response or a member is rejected.
        waves: the number of batches to commit the files in. An interrupted run keeps the batches
            it has already committed.
    """

    job: str = "ingest"
    overwrite: bool = False
    order: Sequence[str] = LINK_ORDER
    members: str = DATA_MEMBER
    ledger_keys: Sequence[str] = ("url",)
    route: Callable[[], Column] = routed_by_url
    path_table: str | None = None
    strict: bool = False
    waves: int = 1

    def __post_init__(self) -> None:
        if self.waves < 1:
            raise ValueError(
                f"files are landed in one wave or more, not in {self.waves}"
            )

    def prevailing(
        self, candidates: DataFrame, keys: Sequence[str], *tie_breakers: str
    ) -> DataFrame:
        """Deduplicate by key, keeping the last candidate if overwriting and the first otherwise."""
        deduplicate = last_per_key if self.overwrite else first_per_key
        return deduplicate(candidates, keys, [*self.order, *tie_breakers])


@dataclass(frozen=True)
class LandingPlan:
    """Metadata describing which files to land or reject for a set of links.

    Attributes:
        deliveries: each link with files to land, with its ``response_id`` and the ``files`` to
            extract from that response. Its ``total`` is the combined size of those files.
        offered: every valid candidate file, whether or not it was selected for its key.
        rejects: every link and file that is not landed, with its ``reason``.
    """

    deliveries: Measured
    offered: DataFrame
    rejects: DataFrame

    def waves(self, downloads: DataFrame, n_batches: int) -> Iterator[DataFrame]:
        """Yield the chunks to land in at most ``n_batches`` batches, or nothing if there are none.

        Each batch covers its own response id range, so together they scan the downloads once.
        """
        if not self.deliveries.n_rows:
            return
        min_id = self.deliveries.least
        max_id = self.deliveries.greatest
        bounds = {
            min_id + (max_id + 1 - min_id) * i // n_batches
            for i in range(n_batches + 1)
        }
        for start, stop in pairwise(sorted(bounds)):
            in_batch = F.col("response_id").between(start, stop - 1)
            bodies = get_bodies_to_unpack(
                downloads.where(in_batch), self.deliveries.where(in_batch)
            )
            yield with_object_key(unpack_verified(bodies))


def plan_landing(
    links: DataFrame | Measured,
    downloads: DataFrame,
    existing_keys: DataFrame,
    rules: LandingRules,
    responses: DataFrame | None = None,
    owners: DataFrame | None = None,
) -> LandingPlan:
    """Build the plan for ``links``, which need ``url``, ``datasource`` and ``rules.order`` columns.

    ``responses`` gives the ``response_id`` to use for each url, by default the latest. If
    ``owners`` maps ``object_key`` to ``url``, a link overwrites only keys that its url owns.
    """
    requested = measured_checkpoint(links)
    # Links with the same url and datasource produce the same keys, so only one needs processing.
    deduped = rules.prevailing(requested.rows, ["url", "datasource"])
    if responses is None:
        responses = get_latest_response_ids(
            prefilter_by_keys(downloads, requested, ["url"])
        )
    unique_links = measured_checkpoint(
        deduped.join(responses, "url", "left"), range_of="response_id"
    )

    outcomes = measured_checkpoint(
        _resolve_link_outcomes(unique_links, downloads, rules)
    )
    if rules.strict:
        raise_on_reject(outcomes.rows)
    if owners is not None:
        outcomes = measured_checkpoint(
            _reject_key_conflicts(outcomes, existing_keys, owners)
        )
    candidates = accepted(outcomes.rows)
    selected_files = rules.prevailing(candidates, ["object_key"], "member_pos")
    if not rules.overwrite:
        keys_to_skip = prefilter_by_keys(existing_keys, outcomes, ["object_key"])
        selected_files = selected_files.join(keys_to_skip, "object_key", "left_anti")
    deliveries = _build_deliveries(selected_files, unique_links.rows.columns)

    link_keys = [*rules.order, "datasource"]
    duplicates = requested.rows.join(
        hint_build_side(unique_links.select(*link_keys)), link_keys, "left_anti"
    )
    rejects = _get_undelivered(
        outcomes.rows, deliveries.rows, link_keys, rules
    ).unionByName(
        with_reason(duplicates, reasons.DUPLICATE_LINK), allowMissingColumns=True
    )
    return LandingPlan(deliveries, candidates, rejects)


def to_ledger_records(landings: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Build one ledger record per key from its last landed file."""
    order = ["modified_at", *LINK_ORDER, "member_pos"]
    metadata = landings.select("url", *order, "display_name", "filename", "datasource")
    return last_per_key(metadata, keys, order).select(
        "url",
        "display_name",
        F.lit(SOURCE).alias("source"),
        F.col("modified_at").alias("downloaded_at"),
        "filename",
        "datasource",
    )


def count_files_per_datasource(landings: DataFrame) -> DataFrame:
    """Count the files and bytes landed for each datasource."""
    return landings.groupBy("datasource").agg(
        F.count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes")
    )


def with_object_key(files: DataFrame) -> DataFrame:
    """Add ``filename`` and ``object_key``, which are null for rows that do not represent a file.

    Archive members use their own base name; plain files use the base name of their url.
    """
    filename = F.when(F.isnotnull("member_pos"), basename(F.coalesce("member", "url")))
    key = object_key("datasource", filename)
    return files.withColumns({"filename": filename, "object_key": key})


def _resolve_link_outcomes(
    links: Measured, downloads: DataFrame, rules: LandingRules
) -> DataFrame:
    """Return one row per link and file, or a rejection reason for links without files."""
    bodies = get_bodies_to_verify(downloads, links.select("response_id"))
    files = verify_members(bodies, rules.members, rules.route())
    reason = F.coalesce(
        F.when(F.isnull("response_id"), reasons.NO_RESPONSE),
        "reason",
        F.when(F.isnull("member_pos"), reasons.NO_DATA),
    )
    joined = links.rows.join(files.drop("status"), "url", "left")
    return with_object_key(joined).withColumn("reason", reason)


def _reject_key_conflicts(
    outcomes: Measured, existing_keys: DataFrame, owners: DataFrame
) -> DataFrame:
    join_keys = ["object_key", "url"]
    conflicts = (
        accepted(outcomes.rows)
        .select(*join_keys, F.lit(reasons.KEY_EXISTS).alias("refusal"))
        .distinct()
        .join(prefilter_by_keys(owners, outcomes, join_keys), join_keys, "left_anti")
        .join(
            prefilter_by_keys(existing_keys, outcomes, ["object_key"]),
            "object_key",
            "left_semi",
        )
    )
    flagged = lookup(outcomes.rows, conflicts, join_keys, spread_by=["member_pos"])
    reason = F.coalesce("reason", "refusal")
    return flagged.withColumn("reason", reason).select(outcomes.rows.columns)


def _build_deliveries(selected_files: DataFrame, link_cols: Sequence[str]) -> Measured:
    """Group the selected files by link."""
    # Group size is bounded: each is a subset of one archive's directory, from a single input row.
    files = F.sort_array(F.collect_list(F.struct(*VERIFIED_FILE_COLUMNS))).alias(
        "files"
    )
    per_link = selected_files.groupBy(*link_cols).agg(
        files, F.sum("n_bytes").alias("n_bytes")
    )
    measured = measured_checkpoint(per_link, range_of="response_id", total_of="n_bytes")
    return measured.select(*link_cols, "files")


def _get_undelivered(
    outcomes: DataFrame,
    deliveries: DataFrame,
    link_keys: Sequence[str],
    rules: LandingRules,
) -> DataFrame:
    """Return the outcomes already rejected, plus valid files excluded by a key conflict."""
    delivered = deliveries.select(
        *link_keys, F.explode("files.member_pos").alias("member_pos")
    )
    undelivered = outcomes.join(delivered, [*link_keys, "member_pos"], "left_anti")
    conflict_reason = reasons.OVERWRITTEN if rules.overwrite else reasons.KEY_EXISTS
    return undelivered.fillna({"reason": conflict_reason})
