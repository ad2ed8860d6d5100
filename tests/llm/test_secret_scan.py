import json
import random
import re

import numpy as np
import pytest

from landfall.llm.automaton import compile_reverse, compile_forward
from landfall.llm.queries import secret_report
from landfall.llm.secret_scan import CORE_RULES, redact_secrets, find_secret_spans
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    evaluate_column,
    load_sample_texts,
)

PATTERNS = [
    r"ab*c",
    r"(?:a|bc){2,3}",
    r"[^a]b?a{2}",
    r"(?i:A)(b|)c+",
    r"c.{2,}a",
    r"(ab){0,2}b",
]

# All credentials in this file are synthetic test data.
SAMPLE_SECRETS = {
    "github_token": "ghp_" + "Zy9" * 12,
    "gitlab_token": "glpat-" + "Zy9_" * 5,
    "registry_token": "npm_" + "Zy9" * 12,
    "slack_token": "xoxb-" + "12Z-" * 6,
    "stripe_key": "sk_test_" + "Zy9" * 8,
    "google_key": "AIza" + "Zy9_Q" * 7,
    "storage_key": "AccountKey=" + "Zy9+" * 21 + "Zy==",
    "access_secret": "secret_access_key = " + "Zy9/" * 10,
    "web_token": "eyJ" + "Zy9" * 5 + ".eyJ" + "Zy9" * 5 + "." + "Zy9" * 5,
    "bearer": "Authorization: Bearer " + "Zy9" * 7,
    "basic_auth": "Authorization: Basic " + "Zy9/" * 5,
    "url_password": "://admin:made-up-word@",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\n" + "Zy9" * 20,
}


def test_automata_match_python_regexes():
    data = "".join(random.Random(1).choices("aabbcc\n", k=1500)).encode()
    reverse_dfa = compile_reverse(PATTERNS)
    forward_dfa = compile_forward(PATTERNS)
    is_match_start = reverse_dfa.accepts[reverse_dfa.trace(data[::-1])[::-1]]
    regexes = [re.compile(pattern.encode()) for pattern in PATTERNS]
    for start in range(len(data)):
        ends = range(start, min(start + 80, len(data)) + 1)
        ends_by_pattern = [
            [end for end in ends if regex.fullmatch(data, start, end)]
            for regex in regexes
        ]
        longest_ends = [max(match_ends, default=None) for match_ends in ends_by_pattern]
        assert forward_dfa.longest_matches(data, start) == longest_ends
        assert is_match_start[start].tolist() == [
            end is not None for end in longest_ends
        ]


def test_automaton_state_propagates_across_lanes():
    automaton = compile_reverse(["a *b"])
    states = automaton.trace((b"a" + b" " * 5000 + b"b")[::-1])
    assert np.flatnonzero(automaton.accepts[states, 0]).tolist() == [5001]


def test_equivalent_patterns_minimize_to_same_state_count():
    assert (
        len(compile_forward(["(a|b)*abb"]).table)
        == len(compile_forward(["(a*b*)*ab{2}|abb"]).table)
        == 5
    )


@pytest.mark.parametrize("pattern", [r"^a", r"a\b", r"(a)\1", r"a+?", r"a(?=b)"])
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError):
        compile_forward([pattern])


def test_core_rules_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "passwd",
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "é",
        "\n",
    ]
    fragments += ["AKIA", "ZZ99ZZ99", "0123abcd", "0123abcd", "to\u212aen"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret = made-up-long-value",
        "0123abcd",
        "0123abcd",
    ]
    texts += ["f" * 3_000_000]
    actual = evaluate_column(spark, texts, find_secret_spans("text", CORE_RULES))
    expected = [
        brute_force.matches(text, brute_force.SECRET_PATTERNS) for text in texts
    ]
    assert [[span[:3] for span in spans] for spans in actual] == expected


def test_redacts_known_secret_formats(spark):
    texts = [f"é {secret} é" for secret in SAMPLE_SECRETS.values()] + [
        "ghp_short",
        "",
        None,
    ]
    expected = [f"é [{kind.upper()}] é" for kind in SAMPLE_SECRETS] + [
        "ghp_short",
        "",
        None,
    ]
    assert evaluate_column(spark, texts, redact_secrets("text")) == expected


def test_redacts_entire_private_key_regardless_of_whitespace_or_escaping(spark):
    def build_key_block(label, *headers):
        lines = [
            f"-----BEGIN {label}-----",
            *headers,
            *["Zy9/" * 16] * 3,
            f"-----END {label}-----",
        ]
        return "\n".join(lines)

    plain_key = build_key_block("PRIVATE KEY")
    keys = [
        plain_key,
        build_key_block(
            "RSA PRIVATE KEY",
            "Proc-Type: 4,ENCRYPTED",
            "DEK-Info: AES-128-CBC,0A1B",
            "",
        ),
        build_key_block("PGP PRIVATE KEY BLOCK", "Version: Made Up v1.0 (none)", ""),
    ]
    variants = [
        key.replace("\n", separator)
        for key in keys
        for separator in ("\n", "\r\n", "\n    ")
    ]
    variants += [json.dumps(key)[1:-1] for key in variants] + [
        plain_key.replace("\n", " ")
    ]
    non_secret_text = "It starts with -----BEGIN PRIVATE KEY----- and ends with -----END PRIVATE KEY-----."
    texts = [f'key: "{key}", next' for key in variants] + [non_secret_text]
    expected = ['key: "[PRIVATE_KEY]", next'] * len(variants) + [non_secret_text]
    assert evaluate_column(spark, texts, redact_secrets("text")) == expected


def test_empty_input_returns_no_rows(spark):
    assert evaluate_column(spark, [], find_secret_spans("text")) == []


def test_secret_report_matches_brute_force(spark, sample_dir):
    expected = {}
    for doc_id, text in load_sample_texts(sample_dir).items():
        spans = brute_force.matches(text, brute_force.SECRET_PATTERNS)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            serialized_spans.count(f"{kind}:") for kind in brute_force.SECRET_PATTERNS
        ]
        expected[doc_id] = (
            *counts,
            brute_force.sha256(serialized_spans),
            serialized_spans,
        )
    assert collect_by_id(secret_report(spark, sample_dir)) == expected
