"""Score toxicity by comparing language models trained on toxic and ordinary (non-toxic) texts.

A text's ``evidence`` is the per-word log-likelihood ratio (LLR) of the two Kneser-Ney models.
Abusive words are sparse, so noise from all the other words would dominate the signal. The
vocabulary therefore includes only words whose usage differs between the classes both significantly
and by a large margin. All others map to one out-of-vocabulary (OOV) token, which is equivalent to
giving them the same distribution in both models. Too high a significance threshold drops rare
insults, such as those in low-resource languages, and too low a threshold admits noise, so it is
chosen by cross-validation on the training texts.

Training uses every labelled text and keeps every qualifying word and token bigram, so the model
grows with the corpus. If its measured size is within the broadcast limit, it is sent to the tasks
and no text is shuffled. Otherwise, the texts' bigrams are joined with the model tables, which gives
the same scores. In that case a bounded-size Bloom filter lets tasks detect most OOV words up front,
so only bigrams involving the remaining words need rows of their own.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.calibration import Calibration, fit_calibration
from landfall.llm.kneser_ney import (
    BIGRAM_COLUMNS,
    BigramModel,
    ClassModels,
    fit_class_models,
    bigram_count_columns,
)
from landfall.llm.staging import saved_steps, text_digest, join_results
from landfall.llm.texts import (
    BLOCK_BYTES,
    NOT_ALPHANUMERIC,
    TextBlock,
    Words,
    iter_block_slices,
    map_texts,
    readable,
)
from landfall.operators.joins import fits_broadcast, lookup
from landfall.runtime.sizes import Measured, measured_checkpoint

_COUNT_BLOCK_BYTES = 2**22

# The Bloom filter has one 64-bit slot per token, up to this limit. Larger vocabularies cause more
# false positives, which affects performance but not correctness.
_MAX_SIEVE_SLOTS = 2**21

# The beginning-of-text and OOV tokens. Neither can collide with a real word.
_MARKERS = (b"^", b"*")
_BEGIN, _COMMON = range(len(_MARKERS))

# Round the LLR to this many decimals for calibration, to bound the data collected to the driver.
_EVIDENCE_DIGITS = 3

# Candidate G-statistic thresholds for cross-validation. By chance alone, 1 word in 40 exceeds the
# lowest and 1 in 130,000 exceeds the highest.
_THRESHOLDS = [5.0, 10.0, 15.0, 20.0]

# Counts are keyed by their held-out ``fold``. The extra id ``_NO_FOLD`` holds out nothing.
_N_FOLDS = 5
_NO_FOLD = _N_FOLDS

_CLASSES = ["toxic", "ordinary"]
_COUNT_COLUMNS = [f"{name}{fold}" for name in _CLASSES for fold in range(_N_FOLDS)]
_COUNT_FIELDS = ", ".join(f"{column} long" for column in _COUNT_COLUMNS)
_WORD_COUNT_SCHEMA = f"token binary, {_COUNT_FIELDS}"
_BIGRAM_COUNT_SCHEMA = f"first binary, second binary, {_COUNT_FIELDS}"
_TEXT_BIGRAM_SCHEMA = "digest binary, first binary, second binary, n long"


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary (one ``token`` per row), the two language models, and their calibration."""

    vocabulary: Measured
    language: ClassModels
    calibration: Calibration


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column with the probability that the full text, of any length, is toxic.

    An existing column of that name is replaced and all others are preserved. Null texts and texts
    without words score zero. The score depends only on the text, so duplicates get the same score.
    """
    logit = model.calibration.slope * F.col("evidence") + model.calibration.intercept
    scored_row = F.col("row").withField(
        "toxicity", F.zeroifnull(0.5 * (1 + F.tanh(0.5 * logit)))
    )
    return (
        _with_log_likelihood_ratio(documents, model, text)
        .select(scored_row.alias("row"))
        .select("row.*")
    )


def train_toxicity(
    labelled: DataFrame,
    *,
    min_significance: float | None = None,
    min_odds_ratio: float = 2.0,
    discount: float = 0.75,
) -> ToxicityModel:
    """Train a model on the ``text`` of all rows with a non-null ``is_toxic`` label.

    The vocabulary contains every word whose G-statistic between the classes, computed from document
    frequencies, is at least ``min_significance``, and whose odds ratio in either direction is at
    least ``min_odds_ratio``. With enough texts even tiny differences are significant, so the G-test
    alone would eventually admit every frequent word. If ``min_significance`` is not given, it is
    chosen by five-fold cross-validation on these rows.

    Rows are not deduplicated. If no word qualifies, every text with words scores the fraction of
    toxic labels, or 0.5 if there are no labels either.
    """
    min_threshold = min(_THRESHOLDS) if min_significance is None else min_significance
    with saved_steps(labelled.sparkSession) as save:
        fold = _assign_fold(text_digest("text"))
        examples = labelled.select(readable("text").alias("text"), "is_toxic", fold)
        examples = save(examples.where("is_toxic IS NOT NULL"))
        significant_words = save(
            _select_significant_words(examples, min_threshold, min_odds_ratio)
        )
        candidates = measured_checkpoint(significant_words.select("token").distinct())
        bigram_counts = save(_aggregate_bigram_counts(examples, candidates))
        if min_significance is None:
            min_significance = _select_threshold(
                examples, significant_words, candidates, bigram_counts, discount
            )

        is_full_dataset = F.col("fold") == _NO_FOLD
        selected_words = significant_words.where(
            is_full_dataset & (F.col("significance") >= min_significance)
        )
        vocabulary = measured_checkpoint(selected_words.select("token"))
        special_tokens = labelled.sparkSession.range(1, numPartitions=1).select(
            _marker_tokens()
        )
        language_models = _fit_language_models(
            bigram_counts.where(is_full_dataset).drop("fold"),
            vocabulary,
            special_tokens,
            discount,
        )
        model = ToxicityModel(
            vocabulary, language_models, Calibration(slope=1, intercept=0)
        )
        return replace(model, calibration=_fit_calibration(examples, model))


def _select_threshold(
    examples: DataFrame,
    significant_words: DataFrame,
    candidates: Measured,
    bigram_counts: DataFrame,
    discount: float,
) -> float:
    """Return the highest threshold whose log loss is within one standard error of the minimum.

    On small datasets a low threshold can have the minimum loss by chance. Each text is scored by
    models trained without its fold. The models for all folds and thresholds share one set of tables.
    """

    def explode_thresholds(df: DataFrame) -> DataFrame:
        threshold = F.explode(F.lit(_THRESHOLDS))
        return df.where(F.col("fold") != _NO_FOLD).withColumn("threshold", threshold)

    spark = examples.sparkSession
    selected_words = (
        explode_thresholds(significant_words)
        .where("significance >= threshold")
        .drop("significance")
    )
    vocabulary = measured_checkpoint(selected_words)
    special_tokens = spark.range(_N_FOLDS, numPartitions=1).selectExpr(
        "int(id) AS fold"
    )
    special_tokens = explode_thresholds(special_tokens.select("fold", _marker_tokens()))
    language_models = _fit_language_models(
        explode_thresholds(bigram_counts), vocabulary, special_tokens, discount
    )

    with saved_steps(spark) as save:
        texts = examples.select(text_digest("text"), "text", "is_toxic")
        word_bigrams = save(
            texts.mapInArrow(
                partial(_count_bigrams_by_text, _build_bloom_filter(candidates)),
                _TEXT_BIGRAM_SCHEMA,
            )
        )
        token_bigrams = save(
            _to_token_bigram_counts(
                explode_thresholds(word_bigrams.select("*", _assign_fold("digest"))),
                ["n"],
                vocabulary,
            )
        )
        label_counts = texts.groupBy("digest", "is_toxic").count()
        scored = _log_likelihood_ratio_by_joins(token_bigrams, language_models).join(
            label_counts.hint("shuffle_hash"), "digest"
        )
        rounded_llr = F.round("evidence", _EVIDENCE_DIGITS).alias("evidence")
        histogram = (
            scored.groupBy("threshold", rounded_llr, "is_toxic").sum("count").toArrow()
        )

    def compute_loss_and_std_error(threshold: float) -> tuple[float, float]:
        threshold_histogram = histogram.filter(
            pc.field("threshold") == threshold
        ).drop_columns("threshold")
        scores, is_toxic, weights = _to_sorted_arrays(threshold_histogram)
        losses = fit_calibration(scores, is_toxic, weights).log_losses(scores, is_toxic)
        total_loss = weights @ losses
        return total_loss, np.sqrt(
            weights @ (losses - total_loss / max(weights.sum(), 1)) ** 2
        )

    cv_results = {
        threshold: compute_loss_and_std_error(threshold) for threshold in _THRESHOLDS
    }
    min_loss, std_error = min(cv_results.values())
    return max(
        threshold
        for threshold, (loss, _) in cv_results.items()
        if loss <= min_loss + std_error
    )


def _assign_fold(digest: Column | str) -> Column:
    """Assign folds by text digest so that duplicates cannot leak across folds."""
    return F.pmod(F.hash(digest), F.lit(_N_FOLDS)).alias("fold")


def _out_of_fold_counts(fold: int) -> dict[str, Column]:
    """Sum each class's counts over all folds except ``fold``."""
    train_folds = [i for i in range(_N_FOLDS) if i != fold]
    return {
        name: F.expr(" + ".join(f"{name}{i}" for i in train_folds)) for name in _CLASSES
    }


def _explode_folds(columns_by_fold: Iterable[dict[str, Column]]) -> Column:
    rows = (
        {"fold": F.lit(fold), **columns} for fold, columns in enumerate(columns_by_fold)
    )
    return F.inline(
        F.array(*(F.struct(*(row[name].alias(name) for name in row)) for row in rows))
    )


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )


def _marker_tokens() -> Column:
    return F.explode(F.array(*map(F.lit, _MARKERS))).alias("token")


def _fit_language_models(
    bigram_counts: DataFrame,
    vocabulary: Measured,
    special_tokens: DataFrame,
    discount: float,
) -> ClassModels:
    token_bigrams = _to_token_bigram_counts(
        bigram_counts,
        bigram_counts.drop(*BIGRAM_COLUMNS, *special_tokens.columns).columns,
        vocabulary,
    )
    return fit_class_models(
        token_bigrams, vocabulary.rows.unionByName(special_tokens), discount
    )


def _select_significant_words(
    examples: DataFrame, min_significance: float, min_odds_ratio: float
) -> DataFrame:
    """Return each ``token`` that passes the G-test and odds ratio test, with its ``significance``.

    The tests run separately for each held-out ``fold``.
    """
    doc_counts = examples.groupBy("is_toxic", "fold").count().collect()

    def count_out_of_fold_docs(fold: int) -> dict[str, Column]:
        return {
            f"all_{name}": F.lit(
                sum(
                    n
                    for label, doc_fold, n in doc_counts
                    if label == class_label and doc_fold != fold
                )
            )
            for name, class_label in zip(_CLASSES, (True, False))
        }

    by_fold = _explode_folds(
        _out_of_fold_counts(fold) | count_out_of_fold_docs(fold)
        for fold in range(_NO_FOLD + 1)
    )
    doc_frequencies = _sum_counts(
        examples.mapInArrow(_count_document_frequencies, _WORD_COUNT_SCHEMA), "token"
    )
    toxic, ordinary = map(F.col, _CLASSES)
    total_toxic, total_ordinary = (
        F.col(f"all_{name}").cast("long") for name in _CLASSES
    )
    toxic_without = total_toxic - toxic
    ordinary_without = total_ordinary - ordinary
    g_statistic = 2 * (
        _log_likelihood(toxic, ordinary)
        + _log_likelihood(toxic_without, ordinary_without)
        - _log_likelihood(total_toxic, total_ordinary)
    )
    odds_ratio = _smoothed_odds(toxic, toxic_without) / _smoothed_odds(
        ordinary, ordinary_without
    )
    is_discriminative = (g_statistic >= min_significance) & (
        F.greatest(odds_ratio, 1 / odds_ratio) >= min_odds_ratio
    )
    significant_words = doc_frequencies.select("token", by_fold).where(
        is_discriminative
    )
    return significant_words.select("fold", "token", g_statistic.alias("significance"))


def _aggregate_bigram_counts(examples: DataFrame, vocabulary: Measured) -> DataFrame:
    """Count distinct word bigrams with each ``fold`` held out, then aggregate by token bigram."""
    # Words contain no spaces, and a single concatenated key shuffles 20% less data than two keys.
    key = F.concat("first", F.lit(b" "), "second")
    partial_counts = examples.mapInArrow(
        _count_bigrams_by_group, _BIGRAM_COUNT_SCHEMA
    ).withColumn("key", key)
    key_parts = (
        F.substring_index(F.col("key").cast("string"), " ", n).cast("binary")
        for n in (1, -1)
    )
    word_bigrams = (
        _sum_counts(partial_counts, "key")
        .withColumns(dict(zip(BIGRAM_COLUMNS, key_parts)))
        .drop("key")
    )
    # Keep the folds in wide format until word bigrams are reduced to the far fewer token bigrams.
    fold_columns = {
        fold: bigram_count_columns(_out_of_fold_counts(fold))
        for fold in range(_NO_FOLD + 1)
    }
    wide_columns = {
        f"{name}_{fold}": fold_columns[fold][name]
        for fold in fold_columns
        for name in fold_columns[fold]
    }
    token_bigrams = _to_token_bigram_counts(
        word_bigrams.withColumns(wide_columns).drop(*_COUNT_COLUMNS),
        list(wide_columns),
        vocabulary,
    )
    unpivot_columns = (
        {name: F.col(f"{name}_{fold}") for name in fold_columns[fold]}
        for fold in fold_columns
    )
    return token_bigrams.select(*BIGRAM_COLUMNS, _explode_folds(unpivot_columns))


def _smoothed_odds(n_with: Column, n_without: Column) -> Column:
    """Compute the odds with 0.5 added to both counts, since either may be zero."""
    return (n_with + 0.5) / (n_without + 0.5)


def _log_likelihood(count_a: Column, count_b: Column) -> Column:
    """Compute the log-likelihood of two counts under their observed proportions."""
    terms = [
        F.when(n > 0, n * F.log(n / (count_a + count_b))).otherwise(0)
        for n in (count_a, count_b)
    ]
    return terms[0] + terms[1]


def _with_log_likelihood_ratio(
    documents: DataFrame, model: ToxicityModel, text: str
) -> DataFrame:
    """Return each document as a ``row`` struct with its LLR as ``evidence``, in nats per word."""
    language_models = model.language
    n_bytes = language_models.tokens.n_bytes + language_models.pairs.n_bytes
    if fits_broadcast(replace(language_models.pairs, n_bytes=n_bytes)):
        tokens = _collect_tokens(model.vocabulary)
        compute_llr = partial(
            _compute_log_likelihood_ratio, tokens, *language_models.as_arrays(tokens)
        )
        # The vocabulary is rehashed for every block, so make blocks at least as large to amortize it.
        llr = map_texts(text, compute_llr, "double", max(BLOCK_BYTES, tokens.nbytes))
        return documents.select(F.struct("*").alias("row"), llr.alias("evidence"))

    with saved_steps(documents.sparkSession) as save:
        texts = documents.select(text_digest(text), readable(text).alias("text"))
        count_bigrams = partial(
            _count_bigrams_by_text, _build_bloom_filter(model.vocabulary)
        )
        word_bigrams = save(texts.mapInArrow(count_bigrams, _TEXT_BIGRAM_SCHEMA))
        token_bigrams = save(
            _to_token_bigram_counts(word_bigrams, ["n"], model.vocabulary)
        )
        return join_results(
            documents,
            text,
            _log_likelihood_ratio_by_joins(token_bigrams, language_models),
        )


def _log_likelihood_ratio_by_joins(
    bigrams: DataFrame, language_models: ClassModels
) -> DataFrame:
    grouped = language_models.with_log_probabilities(bigrams, ["digest"]).groupBy(
        *language_models.by, "digest"
    )
    return grouped.agg(
        F.expr("sum(n * (log_p.toxic - log_p.ordinary)) / sum(n) AS evidence")
    )


def _build_bloom_filter(vocabulary: Measured) -> np.ndarray:
    """Build a single-hash Bloom filter of the vocabulary, stored as an array of 64-bit slots."""
    n_slots = min(1 + vocabulary.n_rows, _MAX_SIEVE_SLOTS)

    def compute_bit_positions(tokens: pa.Array) -> pa.Array:
        return pa.array(_bloom_bit_positions(TextBlock.of(tokens).words(), n_slots))

    bit_position = map_texts(
        F.col("token").cast("string"), compute_bit_positions, "long"
    )
    nonzero_slots = (
        vocabulary.rows.select(bit_position.alias("place"))
        .groupBy(F.shiftright("place", 6).alias("slot"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_slots, np.int64)
    bloom_filter[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    return bloom_filter


def _bloom_bit_positions(words: Words, n_slots: int) -> np.ndarray:
    return (words.hashes() % (64 * n_slots)).view(np.int64)


def _to_token_bigram_counts(
    bigrams: DataFrame, count_cols: Sequence[str], vocabulary: Measured
) -> DataFrame:
    """Map words to tokens and sum the counts by token bigram, using skew-resistant joins."""
    model_keys = vocabulary.rows.drop("token").columns
    for word_col in BIGRAM_COLUMNS:
        known_words = vocabulary.select(
            *model_keys, F.col("token").alias(word_col), F.lit(True).alias("is_known")
        )
        joined = lookup(
            bigrams, known_words, [*model_keys, word_col], spread_by=bigrams.columns
        )
        is_known_token = F.col("is_known") | (
            F.col(word_col) == F.lit(_MARKERS[_BEGIN])
        )
        token = F.when(is_known_token, F.col(word_col)).otherwise(
            F.lit(_MARKERS[_COMMON])
        )
        bigrams = joined.withColumn(word_col, token).select(bigrams.columns)
    keys = [name for name in bigrams.columns if name not in count_cols]
    return bigrams.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_cols))


def _fit_calibration(examples: DataFrame, model: ToxicityModel) -> Calibration:
    rounded_llr = F.round("evidence", _EVIDENCE_DIGITS).alias("evidence")
    scored = (
        _with_log_likelihood_ratio(examples, model, "text")
        .select(rounded_llr, "row.is_toxic")
        .dropna()
    )
    return fit_calibration(
        *_to_sorted_arrays(scored.groupBy("evidence", "is_toxic").count().toArrow())
    )


def _to_sorted_arrays(histogram: pa.Table) -> list[np.ndarray]:
    histogram = histogram.sort_by(
        [("evidence", "ascending"), ("is_toxic", "ascending")]
    )
    return [column.to_numpy() for column in histogram.columns]


def _collect_tokens(vocabulary: Measured) -> pa.Array:
    return _prepend_special_tokens(vocabulary.rows.toArrow()["token"].combine_chunks())


def _prepend_special_tokens(words: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [pa.array(_MARKERS, pa.large_binary()), words.cast(pa.large_binary())]
    )


def _words(texts: pa.Array) -> Words:
    return TextBlock.of(pc.utf8_lower(texts)).words(NOT_ALPHANUMERIC)


def _encode_token_bigrams(
    words: Words, tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code of the bigram ending at each word, and the two token ids for each code."""
    token_ids = (
        pc.index_in(words.strings(), tokens)
        .fill_null(_COMMON)
        .to_numpy()
        .astype(np.int64)
    )
    prev_token_ids = np.append(_BEGIN, token_ids)
    prev_token_ids[words.bounds] = _BEGIN
    codes, unique_bigrams = pd.factorize(prev_token_ids[:-1] * len(tokens) + token_ids)
    return codes, *np.divmod(unique_bigrams, len(tokens))


def _encode_word_bigrams(
    words: Words, vocab_words: pa.Array
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Run :func:`_encode_token_bigrams` with ``vocab_words`` as tokens, decoding ids to strings."""
    tokens = _prepend_special_tokens(vocab_words.unique())
    codes, *token_ids = _encode_token_bigrams(words, tokens)
    return codes, dict(zip(BIGRAM_COLUMNS, map(tokens.take, token_ids)))


def _compute_log_likelihood_ratio(
    tokens: pa.Array, toxic: BigramModel, ordinary: BigramModel, texts: pa.Array
) -> pa.Array:
    words = _words(texts)
    codes, *token_ids = _encode_token_bigrams(words, tokens)
    log_ratios = toxic.log_probabilities(*token_ids) - ordinary.log_probabilities(
        *token_ids
    )
    totals = np.bincount(words.owners(), log_ratios[codes], len(texts))
    return pa.array(totals / words.per_text().clip(1), mask=words.per_text() == 0)


def _iter_tokenized_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for block in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_block_slices(batch["text"], _COUNT_BLOCK_BYTES)
    ):
        yield block, _words(block["text"])


def _count_by_group(
    block: pa.RecordBatch, texts: np.ndarray, codes: np.ndarray, n_codes: int
) -> dict[str, np.ndarray]:
    is_toxic = block["is_toxic"].to_numpy(zero_copy_only=False)
    group_ids = np.where(is_toxic, 0, _N_FOLDS) + block["fold"].to_numpy()
    counts = np.bincount(
        group_ids[texts] * n_codes + codes, minlength=len(_COUNT_COLUMNS) * n_codes
    )
    return dict(zip(_COUNT_COLUMNS, counts.reshape(len(_COUNT_COLUMNS), n_codes)))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each word's document frequency by class and fold within each block."""
    for block, words in _iter_tokenized_blocks(batches):
        encoded = words.strings().dictionary_encode()
        text_word_keys = pd.unique((words.owners() << 32) + encoded.indices.to_numpy())
        counts = _count_by_group(
            block, *np.divmod(text_word_keys, 2**32), len(encoded.dictionary)
        )
        yield _to_record_batch(token=encoded.dictionary, **counts)


def _count_bigrams_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count word bigrams by class and fold within each block."""
    for block, words in _iter_tokenized_blocks(batches):
        codes, bigrams = _encode_word_bigrams(words, words.strings())
        yield _to_record_batch(
            **bigrams,
            **_count_by_group(block, words.owners(), codes, len(bigrams["first"])),
        )


def _count_bigrams_by_text(
    sieve: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count word bigrams per text, treating words not in the Bloom filter ``sieve`` as OOV."""
    for block, words in _iter_tokenized_blocks(batches):
        bit_positions = _bloom_bit_positions(words, len(sieve))
        maybe_in_vocab = sieve[bit_positions >> 6] >> (bit_positions & 63) & 1 == 1
        codes, bigrams = _encode_word_bigrams(
            words, words.strings().filter(maybe_in_vocab)
        )
        text_bigram_keys, counts = np.unique(
            (words.owners() << 32) + codes, return_counts=True
        )
        text_indices, codes = np.divmod(text_bigram_keys, 2**32)
        bigram_columns = {name: values.take(codes) for name, values in bigrams.items()}
        yield _to_record_batch(
            digest=block["digest"].take(text_indices), **bigram_columns, n=counts
        )


def _to_record_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch, casting Arrow columns to the binary type that Spark expects."""
    arrays = [
        c.cast(pa.binary()) if isinstance(c, pa.Array) else c for c in columns.values()
    ]
    return pa.record_batch(arrays, list(columns))
