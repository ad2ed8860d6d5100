"""Per-class interpolated Kneser-Ney bigram models that back off to shared counts.

For each class, a bigram's discounted count backs off to the second word's continuation count (the
number of distinct words it follows) in that class, then to its continuation count across all
classes. A bigram that is rare or unseen in one class is therefore estimated from the other classes
instead of getting a fixed probability floor.

Multiple words may map to one token. Discounts and distinct counts always use word bigrams;
otherwise, a word with a thousand successors sharing one token would leave almost no probability
mass for unseen successors.

The models are stored as DataFrames, so they can be of any size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import lookup
from landfall.runtime.sizes import Measured, measured_checkpoint

BIGRAM_COLUMNS = ["first", "second"]


@dataclass(frozen=True)
class BigramModel:
    """A single class's model as arrays over integer token ids.

    ``pairs`` holds the sorted bigram keys ``first * n_tokens + second``, and ``direct`` holds the
    discounted probability of each.
    """

    pairs: np.ndarray
    direct: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray

    def log_probabilities(
        self, first_ids: np.ndarray, second_ids: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of ``P(second | first)`` for each bigram."""
        bigram_keys = first_ids * len(self.lower) + second_ids
        indices = np.searchsorted(self.pairs, bigram_keys)
        discounted_probs = np.where(
            self.pairs[indices] == bigram_keys, self.direct[indices], 0
        )
        return np.log(
            discounted_probs + self.backoff[first_ids] * self.lower[second_ids]
        )


@dataclass(frozen=True)
class ClassModels:
    """Per-class bigram models stored as lookup tables.

    ``P(second | first) = kept / total(first) + backoff(first) * lower(second)``.

    ``pairs`` holds the discounted count ``kept`` of each observed bigram, and ``tokens`` holds the
    other three terms per ``token``. All four are structs with one field per class in ``classes``.
    If the tables contain multiple independent sets of models, the ``by`` columns identify each set.
    """

    classes: Sequence[str]
    tokens: Measured
    pairs: Measured
    by: Sequence[str] = ()

    def with_log_probabilities(
        self, df: DataFrame, spread_by: Sequence[str]
    ) -> DataFrame:
        """Add a ``log_p`` struct column by joining the model tables on ``first`` and ``second``."""
        contexts = self.tokens.select(
            *self.by, F.col("token").alias("first"), "total", "backoff"
        )
        continuations = self.tokens.select(
            *self.by, F.col("token").alias("second"), "lower"
        )
        joined_df = df
        for table, join_keys in (
            (contexts, ["first"]),
            (continuations, ["second"]),
            (self.pairs, BIGRAM_COLUMNS),
        ):
            joined_df = lookup(
                joined_df, table, [*self.by, *join_keys], spread_by=spread_by
            )
        formula = (
            "ln(zeroifnull(kept.{0}) / total.{0} + backoff.{0} * lower.{0}) AS {0}"
        )
        log_p = F.struct(*(F.expr(formula.format(name)) for name in self.classes))
        return joined_df.select(*df.columns, log_p.alias("log_p"))

    def as_arrays(self, vocabulary: pa.Array) -> list[BigramModel]:
        """Collect each class's model to the driver, with all tokens in ``vocabulary`` order.

        Check that the models fit in memory before calling this.
        """
        tokens, pairs = self.tokens.rows.toArrow(), self.pairs.rows.toArrow()
        tokens = tokens.take(
            pc.index_in(vocabulary, tokens["token"].cast(vocabulary.type))
        )
        first_ids, second_ids = (
            pc.index_in(pairs[col_name].cast(vocabulary.type), vocabulary)
            .to_numpy()
            .astype(np.int64)
            for col_name in BIGRAM_COLUMNS
        )
        bigram_keys = first_ids * len(vocabulary) + second_ids
        sort_order = np.argsort(bigram_keys)

        def build_model(class_name: str) -> BigramModel:
            discounted_counts, total, backoff, lower = (
                pc.struct_field(column, class_name).to_numpy()
                for column in (
                    pairs["kept"],
                    tokens["total"],
                    tokens["backoff"],
                    tokens["lower"],
                )
            )
            # Append a sentinel bigram that sorts last so binary searches stay in bounds.
            discounted_probs = np.append(
                (discounted_counts / total[first_ids])[sort_order], 0
            )
            return BigramModel(
                np.append(bigram_keys[sort_order], len(vocabulary) ** 2),
                discounted_probs,
                backoff,
                lower,
            )

        return [build_model(name) for name in self.classes]


def bigram_count_columns(counts: Mapping[str, Column]) -> dict[str, Column]:
    """Return a distinct word bigram's class counts and presence flags, to sum per token bigram."""
    distinct_flags = {
        f"distinct_{name}": (n > 0).cast("long") for name, n in counts.items()
    }
    return {
        **counts,
        **distinct_flags,
        "distinct": (sum(counts.values()) > 0).cast("long"),
    }


def fit_class_models(
    counts_df: DataFrame, tokens_df: DataFrame, discount: float
) -> ClassModels:
    """Fit the per-class models over every ``token`` in ``tokens_df``.

    ``counts_df`` has one row per distinct (``first``, ``second``) bigram and a count column named
    after each class. If multiple words map to one token, it must contain the sums of all
    :func:`bigram_count_columns`. Any additional columns in ``tokens_df`` are grouping keys and must
    also be in ``counts_df``; each group is fitted independently.
    """
    group_cols = tokens_df.drop("token").columns
    classes = [
        name
        for name in counts_df.drop(*group_cols, *BIGRAM_COLUMNS).columns
        if not name.startswith("distinct")
    ]
    if "distinct" not in counts_df.columns:
        counts_df = counts_df.withColumns(
            bigram_count_columns({name: F.col(name) for name in classes})
        )

    def build_class_struct(formula: str, alias: str) -> Column:
        fields = (
            F.expr(formula.format(c=name, d=f"{discount}D")).alias(name)
            for name in classes
        )
        return F.struct(*fields).alias(alias)

    pairs = measured_checkpoint(
        counts_df.select("*", build_class_struct("{c} - {d} * distinct_{c}", "kept"))
    )
    exploded_df = pairs.rows.select(
        F.posexplode(F.array(*BIGRAM_COLUMNS)).alias("side", "token"), "*"
    )
    token_counts = measured_checkpoint(
        exploded_df.unionByName(tokens_df, allowMissingColumns=True)
        .groupBy(*group_cols, "token")
        .agg(
            build_class_struct("sum(if(side = 0, {c}, 0))", "total"),
            build_class_struct("sum(if(side = 0, distinct_{c}, 0))", "n_after"),
            build_class_struct("sum(if(side = 1, distinct_{c}, 0))", "n_before"),
            F.expr("1 + sum(if(side = 1, `distinct`, 0)) AS n_shared"),
        )
    )
    totals = F.struct(
        build_class_struct("sum(n_before.{c})", "n_pairs"),
        build_class_struct("count_if(n_before.{c} > 0)", "n_tokens"),
        F.sum("n_shared").alias("n_shared"),
    )
    lower_order_formula = (
        "greatest(n_before.{c} - {d}, 0) / greatest(whole.n_pairs.{c}, 1) + n_shared"
        " / whole.n_shared * coalesce({d} * try_divide(whole.n_tokens.{c}, whole.n_pairs.{c}), 1)"
    )
    totals_df = token_counts.rows.groupBy(*group_cols).agg(totals.alias("whole"))
    estimates_df = token_counts.rows.join(
        F.broadcast(totals_df), group_cols or None
    ).select(
        *group_cols,
        "token",
        build_class_struct("greatest(total.{c}, 1)", "total"),
        build_class_struct(
            "coalesce({d} * try_divide(n_after.{c}, total.{c}), 1)", "backoff"
        ),
        build_class_struct(lower_order_formula, "lower"),
    )
    # The estimates replace an equal number of counts, so the same size bounds apply.
    token_estimates = Measured(estimates_df, token_counts.n_rows, token_counts.n_bytes)
    return ClassModels(
        classes,
        token_estimates,
        pairs.select(*group_cols, *BIGRAM_COLUMNS, "kept"),
        group_cols,
    )
