"""Secret scanning for passwords, keys and tokens, applying all rules in one pass over the bytes.

The rules are compiled into one deterministic finite automaton (DFA), so each byte costs one table
lookup regardless of the number of rules, with no backtracking. The pass runs in reverse to find
where matches start. Each rule's forward DFA runs only from those offsets to find where they end.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.llm.automaton import compile_reverse, compile_forward
from landfall.llm.spans import Span, find_spans, redact_spans
from landfall.llm.texts import TextBlock

_BLOCK_BYTES = 2**21


@dataclass(frozen=True)
class SecretRule:
    """A rule matching the prefix ``lead`` followed by a ``value`` of at least ``min_length`` bytes.

    Matches of one rule are leftmost-longest and never overlap. A match whose value is too short is
    skipped entirely.
    """

    kind: str
    lead: str
    value: str
    min_length: int = 1


_ASSIGNMENT = r"""["']? *[:=] *["']?"""

CORE_RULES = (
    SecretRule(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}",
        r"[A-Za-z0-9+/_.=-]+",
        12,
    ),
    SecretRule("access", "", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", "", r"[0-9a-f]{16,}"),
)

_KEY_BEGIN = r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"
_KEY_END = _KEY_BEGIN.replace("BEGIN", "END")
_KEY_HEADER = r"(?:Proc-Type|DEK-Info|Version|Comment): [A-Za-z0-9 ,.:/()-]+"
_BASE64 = r"[A-Za-z0-9+/=]"
# A literal or JSON-escaped line break, followed by any indentation.
_NEW_LINE = r"(?:[\r\n]|\\+[rn])[ \t]*"

# Documented formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("github_token", r"gh[pousr]_|github_pat_", r"[A-Za-z0-9_]+", 36),
    SecretRule("gitlab_token", r"glpat-", r"[A-Za-z0-9_-]+", 20),
    SecretRule("registry_token", r"npm_|hf_", r"[A-Za-z0-9]+", 34),
    SecretRule("slack_token", r"xox[abprs]-", r"[A-Za-z0-9-]+", 20),
    SecretRule("stripe_key", r"[rs]k_(?:live|test)_", r"[A-Za-z0-9]+", 24),
    SecretRule("google_key", r"AIza", r"[A-Za-z0-9_-]+", 35),
    SecretRule("storage_key", r"AccountKey=", rf"{_BASE64}+", 40),
    SecretRule(
        "access_secret", rf"(?i:secret_?access_?key){_ASSIGNMENT}", rf"{_BASE64}+", 40
    ),
    SecretRule(
        "web_token", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40
    ),
    SecretRule("bearer", r"(?i:authorization: *bearer +)", r"[A-Za-z0-9+/_.=-]+", 20),
    SecretRule("basic_auth", r"(?i:authorization: *basic +)", rf"{_BASE64}+", 16),
    SecretRule("url_password", r"://[A-Za-z0-9_.-]+:", r"[A-Za-z0-9_.%!$*+=-]+@", 7),
    SecretRule(
        "private_key",
        _KEY_BEGIN,
        rf"(?:(?:{_NEW_LINE})+{_KEY_HEADER})*(?:{_BASE64}|{_NEW_LINE})+(?:{_KEY_END})?",
        32,
    ),
    # Text extracted from a web page has spaces where the key had line breaks.
    SecretRule("private_key", _KEY_BEGIN, rf"(?: +{_BASE64}+)+ +{_KEY_END}", 90),
)

DEFAULT_RULES = CORE_RULES + FORMAT_RULES


def find_secret_spans(
    text: Column | str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> Column:
    """Return all secrets in a text as an array of (kind, start, end, score), in code points.

    Spans are sorted by start, then by rule order. Matches of different rules may overlap. A null or
    empty text has no spans. Each row is scanned independently of other rows and columns.
    """
    return find_spans(text, SecretScanner(rules), _BLOCK_BYTES)


def redact_secrets(
    text: Column | str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> Column:
    """Replace each secret with a placeholder such as ``[HEX]``. Nulls are preserved."""
    return F.coalesce(redact_spans(text, SecretScanner(rules), _BLOCK_BYTES), text)


class SecretScanner:
    """Callable that applies compiled rules to an Arrow array and returns each text's spans."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        if not rules:
            raise ValueError("give at least one rule")
        patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        self._rules = list(rules)
        self._combined = compile_reverse(patterns)
        self._own = [
            compile_forward([rule.lead, pattern])
            for rule, pattern in zip(rules, patterns)
        ]

    def __call__(self, texts: pa.Array) -> list[list[Span]]:
        block = TextBlock.of(texts)
        matches = np.array(sorted(self._matches(block.data)), np.int64).reshape(-1, 3)
        starts, rule_indices, ends = matches.T
        text_indices = block.owners(starts)
        char_offsets = [
            block.n_chars(block.bounds[text_indices], offsets).tolist()
            for offsets in (starts, ends)
        ]
        spans_by_text = [[] for _ in range(len(texts))]
        for text_index, rule_index, start, end in zip(
            text_indices, rule_indices, *char_offsets
        ):
            spans_by_text[text_index].append(
                Span(self._rules[rule_index].kind, start, end)
            )
        return spans_by_text

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield (start, rule index, end) for each secret, with offsets in bytes."""
        accepts = self._combined.accepts
        states = self._combined.trace(data[::-1])[::-1]
        match_starts = np.flatnonzero(accepts.any(axis=1)[states])
        for rule_index, (rule, forward_dfa) in enumerate(zip(self._rules, self._own)):
            end = 0
            for start in match_starts[
                accepts[states[match_starts], rule_index]
            ].tolist():
                if start >= end:
                    value_start, end = forward_dfa.longest_matches(data, start)
                    if end - value_start >= rule.min_length:
                        yield start, rule_index, end
