"""Quality filtering based on simple counts and each document's distance from its language's reference distributions.

All-caps text, symbol noise, keyword lists and tables all show up in one of two histograms: character classes, or the
language's most common words. Each histogram is compared with a reference using Jensen-Shannon distance.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapcast.llm.frames import (
    passthrough_columns,
    with_passthrough_columns,
    evaluate_once,
    materialize,
    get_passthrough_column,
    restore_passthrough_columns,
)
from lapcast.llm.text import let, null_to_empty, split_words
from lapcast.operators.skew import prepare_join_side

# Character classes other than lowercase or caseless letters and whitespace. They are disjoint and exhaustive.
_PUNCTUATION = r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}。，、"""
_EMPHASIS = "!?¡¿！？"
_SYMBOLS = r"#*$%&|<>"
_NAMED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", _PUNCTUATION, _EMPHASIS, _SYMBOLS)
_MINORITY_CHAR_CLASSES = (*_NAMED_CLASSES, r"^\s" + "".join(_NAMED_CLASSES))
_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_CLASS_COUNT = len(_MINORITY_CHAR_CLASSES) + 2

# Size, in words, of the sliding window used to measure repetition.
_WINDOW_WORDS = 3
# Number of bits reserved for a word position within a text.
_POSITION_BITS = 31
# Total weight each document distributes over its words. Integer weights make sums independent of row order.
_DOCUMENT_WEIGHT = 2**26

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Distances range from 0 for identical histograms to 1 for disjoint ones."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.22
    # Minimum number of characters or words needed for a meaningful histogram comparison.
    min_histogram_chars: int = 200
    min_histogram_words: int = 50
    # A language's common words are its most frequent short words, which approximate its function words.
    common_words: int = 24
    common_word_chars: int = 6
    # Minimum number of documents a language needs to get its own reference distributions.
    min_documents: int = 20


@dataclass(frozen=True)
class LanguageReferences:
    """Reference distributions of typical documents in each language."""

    # The ``common_words`` for each ``lang``.
    word_lists: DataFrame
    # The ``class_shares`` and ``word_shares`` (one bin per common word, plus one for all others) for each ``lang``.
    shares: DataFrame
    # Character class shares across all languages, or None if there were no documents to fit on.
    overall_class_shares: Sequence[float] | None

    def save(self, folder: str) -> None:
        """Write the references to a new ``folder`` so that later crawls can be evaluated against the same baseline."""
        self.word_lists.write.parquet(f"{folder}/word_lists")
        self.shares.write.parquet(f"{folder}/shares")
        overall_shares = (
            F.lit(self.overall_class_shares).cast("array<double>").alias("class_shares")
        )
        self.shares.sparkSession.range(1).select(overall_shares).write.parquet(
            f"{folder}/overall"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageReferences":
        word_lists_df, shares_df = (
            prepare_join_side(spark.read.parquet(f"{folder}/{name}"))
            for name in ("word_lists", "shares")
        )
        return cls(
            word_lists_df,
            shares_df,
            spark.read.parquet(f"{folder}/overall").first().class_shares,
        )


def fit_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> LanguageReferences:
    """Fit reference distributions on all documents that are long enough for a histogram.

    Class shares are medians and word shares weight every document equally, so the result is robust to a minority of
    low-quality documents.
    """
    word_lists_df = _build_common_word_lists(docs, rules)
    return _build_references(
        _compute_text_stats(docs.select("lang", "text"), word_lists_df),
        word_lists_df,
        rules,
    )


def evaluate_quality(
    docs: DataFrame,
    references: LanguageReferences | None = None,
    rules: QualityRules = QualityRules(),
    with_text: bool = True,
) -> DataFrame:
    """Add counts, distances and pass/fail flags to every row.

    - ``n_words`` and ``word_chars``: the number of words and of characters in them.
    - ``n_symbols``: the number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in repeated three-word windows.
    - ``base_failed``: true if there are too few words or too many repeated words.
    - ``class_distance`` and ``word_distance``: distances from the language's reference histograms; null if the text
      is too short or no reference is available.
    - ``kept``: true if not ``base_failed`` and no distance exceeds its threshold by more than the sampling noise
      expected at that text length.

    If ``references`` is omitted, they are fitted on ``docs`` from a checkpoint of the per-row statistics. If
    ``with_text`` is false, the ``text`` column is dropped from both the checkpoint and the result.

    Each row is evaluated independently on its full text, so null or duplicate ids and duplicate rows have no effect.
    Null and empty texts have zero counts and fail. A null or unknown ``lang`` falls back to the character class
    shares across all languages and skips the word comparison. A value exactly at a threshold passes. Existing columns
    with the output names are overwritten, and empty input produces empty output.
    """
    word_lists_df = (
        references.word_lists if references else _build_common_word_lists(docs, rules)
    )
    stats_df = _compute_text_stats(
        with_passthrough_columns(docs, "lang", "text"), word_lists_df
    )
    stats_df = (
        stats_df
        if with_text
        else stats_df.drop(get_passthrough_column(stats_df, "text"))
    )
    if references is None:
        stats_df = materialize(stats_df)
        references = _build_references(stats_df, word_lists_df, rules)

    n_words, n_chars = F.col("n_words"), F.col("size")
    class_shares = F.coalesce(
        "class_shares", F.lit(references.overall_class_shares).cast("array<double>")
    )
    class_distance = jensen_shannon_distance(F.col("classes"), class_shares)
    word_distance = jensen_shannon_distance(F.col("word_counts"), F.col("word_shares"))
    distances = evaluate_once(
        class_distance=F.when(n_chars >= rules.min_histogram_chars, class_distance),
        word_distance=F.when(n_words >= rules.min_histogram_words, word_distance),
    )
    distances_df = stats_df.join(references.shares, "lang", "left").select(
        "*", distances
    )

    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_class_outlier = _exceeds_distance_limit(
        "class_distance", rules.max_class_distance, F.lit(_CLASS_COUNT), n_chars
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance", rules.max_word_distance, F.size("word_shares"), n_words
    )
    flagged_df = distances_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_class_outlier | is_word_outlier),
        }
    )
    return restore_passthrough_columns(
        flagged_df,
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the Jensen-Shannon divergence, in bits, between two histograms.

    The histograms don't need to be normalised. The result is null if either is null or empty.
    """

    def normalize(histogram: Column) -> Column:
        return let(
            _array_sum(histogram),
            lambda total: F.transform(
                histogram, lambda count: F.try_divide(count, total)
            ),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        let(left, normalize),
        let(right, normalize),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.sqrt(F.abs(_array_sum(terms)))


def _build_common_word_lists(docs: DataFrame, rules: QualityRules) -> DataFrame:
    tokenized_df = docs.filter("lang IS NOT NULL").select(
        "lang", evaluate_once(words=split_words("text"))
    )
    weight = F.rint(_DOCUMENT_WEIGHT / F.size("words")).cast("bigint")
    weighted_df = tokenized_df.filter(
        F.size("words") >= max(rules.min_histogram_words, 1)
    ).withColumn("weight", weight)
    occurrences_df = weighted_df.select(
        "lang", "weight", F.explode("words").alias("word")
    )
    short_words_df = occurrences_df.filter(F.length("word") <= rules.common_word_chars)
    vocabulary_df = short_words_df.groupBy("lang", "word").agg(
        F.sum("weight").alias("weight")
    )

    # The rank filter is applied before the shuffle too, so each task emits only its local top words per language.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("weight"), "word")
    )
    top_words_df = vocabulary_df.withColumn("place", rank).filter(
        F.col("place") <= rules.common_words
    )
    return prepare_join_side(
        materialize(
            top_words_df.groupBy("lang").agg(
                F.sort_array(F.collect_list("word")).alias("common_words")
            )
        )
    )


def _compute_text_stats(df: DataFrame, word_lists_df: DataFrame) -> DataFrame:
    """Replace ``text`` with its count columns, its ``size``, and the ``classes`` and ``word_counts`` histograms."""
    text = null_to_empty("text")
    words = F.col("words")
    class_counts = F.col("classes")
    base_columns = evaluate_once(
        words=split_words(text), classes=_count_char_classes(text), size=F.length(text)
    )
    tokenized_df = (
        df.join(word_lists_df, "lang", "left")
        .select("*", base_columns)
        .withColumn("windows", _hash_windows(words))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.col("size") - class_counts[len(_MINORITY_CHAR_CLASSES)],
        "n_symbols": class_counts[_MINORITY_CHAR_CLASSES.index(_SYMBOLS)],
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(words, F.col("windows")),
    }
    count_columns = (count.cast("bigint").alias(name) for name, count in counts.items())
    word_counts = _count_common_words(words).alias("word_counts")
    return tokenized_df.select(
        *passthrough_columns(df), "lang", "size", "classes", word_counts, *count_columns
    )


def _build_references(
    stats_df: DataFrame, word_lists_df: DataFrame, rules: QualityRules
) -> LanguageReferences:
    eligible_df = stats_df.filter(F.col("n_words") >= max(rules.min_histogram_words, 1))
    # Rounding bounds the number of distinct values that an exact median has to hold in memory.
    median_exprs = [
        f"median(rint(1e4 * classes[{i}] / size) / 1e4)" for i in range(_CLASS_COUNT)
    ]
    bins = range(rules.common_words + 1)
    weight_exprs = [
        f"sum(bigint(rint({_DOCUMENT_WEIGHT} * get(word_counts, {i}) / n_words)))"
        for i in bins
    ]
    rollup_df = eligible_df.rollup("lang").agg(
        F.grouping("lang").alias("overall"),
        F.count("*").alias("documents"),
        F.array(*map(F.expr, median_exprs)).alias("class_shares"),
        F.array(
            *(
                F.expr(weight_expr) / _DOCUMENT_WEIGHT / F.count("*")
                for weight_expr in weight_exprs
            )
        ).alias("word_shares"),
    )
    rollup_df = materialize(
        rollup_df.withColumn("word_shares", F.array_compact("word_shares"))
    )
    overall_row = rollup_df.filter("overall = 1").first()
    shares_df = (
        rollup_df.filter(F.col("documents") >= rules.min_documents)
        .dropna()
        .drop("overall", "documents")
    )
    return LanguageReferences(
        word_lists_df,
        prepare_join_side(shares_df),
        overall_row and overall_row.class_shares,
    )


def _exceeds_distance_limit(
    distance_col: str, limit: float, num_bins: Column, sample_size: Column
) -> Column:
    # A random sample of size n has an expected divergence of about (num_bins - 1) / (8 n ln 2) bits. Allow twice that.
    noise_tolerance = F.try_divide(num_bins - 1, 4 * F.ln(F.lit(2.0)) * sample_size)
    return F.coalesce(
        F.col(distance_col) ** 2 - noise_tolerance > limit**2, F.lit(False)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _append_remainder_bin(bins: Column, total: Column) -> Column:
    """Append a bin holding the part of ``total`` that ``bins`` don't account for."""
    bins = bins.cast("array<double>")
    return let(
        bins,
        lambda counts: F.array_append(
            counts, F.greatest(total - _array_sum(counts), F.lit(0.0))
        ),
    )


def _count_char_classes(text: Column) -> Column:
    """Count the characters in each minority class, then whitespace, then lowercase or caseless letters."""

    def count_classes(remaining_text: Column) -> Column:
        def count_matches(char_class: str) -> Column:
            return F.length(remaining_text) - F.length(
                F.regexp_replace(remaining_text, f"[{char_class}]+", "")
            )

        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        return F.array(
            *map(count_matches, _MINORITY_CHAR_CLASSES), n_spaces + count_matches(r"\s")
        )

    # A cheap ASCII pass strips the bulk of most texts, so the Unicode classes are only matched against the remainder.
    remaining_text = F.regexp_replace(
        F.regexp_replace(text, "[a-z ]+", ""), f"[{_LETTERS}]+", ""
    )
    return _append_remainder_bin(let(remaining_text, count_classes), F.length(text))


def _count_common_words(words: Column) -> Column:
    """Count the occurrences of each of the ``common_words``, with a final bin for all other words."""

    def join_short_words(max_bytes: Column) -> Column:
        """Wrap each short word in a tab and a space so that a substring search matches only whole words."""
        short_words = F.filter(words, lambda word: F.octet_length(word) <= max_bytes)
        return F.concat(F.lit("\t"), F.array_join(short_words, " \t"), F.lit(" "))

    def build_histogram(delimited_text: Column) -> Column:
        def count_occurrences(word: Column) -> Column:
            without_word = F.replace(
                delimited_text, F.concat(F.lit("\t"), word, F.lit(" "))
            )
            return (F.octet_length(delimited_text) - F.octet_length(without_word)) / (
                F.octet_length(word) + 2
            )

        return F.transform("common_words", count_occurrences)

    delimited_text = let(
        F.array_max(F.transform("common_words", F.octet_length)), join_short_words
    )
    return _append_remainder_bin(let(delimited_text, build_histogram), F.size(words))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _window_at(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(_WINDOW_WORDS)]


def _hash_windows(words: Column) -> Column:
    """Encode each window as a long (hash in the high bits, position in the low bits) and sort to group equal hashes."""

    def encode_windows(word_array: Column) -> Column:
        placeholders = F.array_repeat(F.lit(0), F.size(word_array) - _WINDOW_WORDS + 1)
        return F.transform(
            placeholders,
            lambda _, i: F.shiftleft(
                F.xxhash64(*_window_at(word_array, i)), _POSITION_BITS
            )
            + i,
        )

    return F.sort_array(let(words, encode_windows))


def _count_repeated_words(words: Column, hashed_windows: Column) -> Column:
    """Count the words in repeated windows. Hash matches are verified against the words to rule out collisions."""

    def decode_window(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_window_at(words, start)).alias("words"),
            start.alias("start"),
        )

    candidates = _filter_adjacent_duplicates(
        hashed_windows, lambda encoded: F.shiftright(encoded, _POSITION_BITS)
    )
    sorted_candidates = F.sort_array(
        F.transform(F.array_distinct(candidates), decode_window)
    )
    repeated_windows = let(
        sorted_candidates,
        lambda windows: _filter_adjacent_duplicates(
            windows, lambda window: window["words"]
        ),
    )
    positions = F.transform(
        repeated_windows["start"],
        lambda start: F.array(*(start + offset for offset in range(_WINDOW_WORDS))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items that have the same ``key`` as an adjacent item. An item matching on both sides appears twice."""
    next_items = F.slice(items, 2, F.size(items))
    duplicate_pairs = F.zip_with(
        items,
        next_items,
        lambda item, next_item: F.when(
            key(item) == key(next_item), F.array(item, next_item)
        ),
    )
    return F.flatten(F.array_compact(duplicate_pairs))
