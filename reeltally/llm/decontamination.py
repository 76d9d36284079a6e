"""Detect benchmark passages in training documents, and remove either the passages or the documents.

The hashes of the benchmark's word n-grams are counted and broadcast as a set. Document n-grams are checked against it
map-side, and only the hits are shuffled for exact verification. If the set is too large to broadcast, a Bloom filter is
used instead. If it also exceeds the filter's capacity, it is sharded, at the cost of one scan per shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.expressions import (
    ascii_lower,
    index_range,
    let,
    matches,
    null_to_empty,
)
from reeltally.llm.lookups import (
    join_lookup,
    key_from_names,
    document_key,
    materialize_lookup,
    alias_columns,
)
from reeltally.operators import bloom
from reeltally.operators.joins import prefilter
from reeltally.operators.reshape import union_by_name
from reeltally.sources.scratch import materialize

NGRAM_SIZE = 13
MIN_HIT_PERCENT = 5
WINDOWS_PER_SHARD = bloom.CAPACITY

# Every non-alphanumeric ASCII character separates words. Java matches an explicit list faster than character ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `hit_words`, `item_ids` and `contaminated` for each row of `docs`.

    `benchmark` has `item_id` and `text`. Words are compared with A-Z lowercased. Each item yields all its n-grams of
    `window` words; a shorter item yields a single n-gram, and an item without words yields none. A word is a hit if it
    lies within a matching n-gram, and `hit_words` lists the zero-based positions of those words. A document is
    `contaminated` if it has a hit and at least `min_hit_percent` percent of its words are hits.

    Null texts have no words, and long texts are not truncated. Items with a null id match but are not listed, and
    duplicate ids are listed once. Duplicate documents produce identical rows. An empty benchmark matches nothing, and
    empty `docs` returns no rows.
    """
    word_count = F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN)).cast(
        "bigint"
    )
    doc_lengths = docs.select(
        *alias_columns(document_key()), word_count.alias("n_words")
    )
    hits = _find_benchmark_hits(docs, benchmark, window).drop("n_words")
    joined = join_lookup(doc_lengths, hits, key_from_names(*document_key()))
    filled = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
    )
    return filled.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        "hit_words",
        "item_ids",
        _is_contaminated(min_hit_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows of `docs` that `measure_contamination` flags as contaminated, leaving the rest unchanged."""
    contaminated = _find_benchmark_hits(docs, benchmark, window).filter(
        _is_contaminated(min_hit_percent)
    )
    return join_lookup(
        docs,
        materialize_lookup(contaminated.select(*document_key())),
        document_key(),
        "left_anti",
    )


def cut_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """Remove each hit word and its trailing separators from `text`. All rows are kept, and null texts stay null."""
    hits = _find_benchmark_hits(docs, benchmark, window).select(
        *document_key(), "hit_words"
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), *alias_columns(document_key()))
    joined = join_lookup(
        keyed_docs,
        materialize_lookup(hits, 4 * F.size("hit_words")),
        key_from_names(*document_key()),
    )
    text = F.col("row.text")

    def drop_hit_words(tokens: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(tokens)), "hit_words"),
            lambda position: tokens[position],
        )

    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    remaining_text = F.concat_ws(
        "",
        leading_separators,
        let(matches(text, f"{_WORD_PATTERN}[{_SEPARATORS}]*"), drop_hit_words),
    )
    cleaned_text = F.when(F.col("hit_words").isNull(), text).otherwise(remaining_text)
    return joined.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _is_contaminated(min_hit_percent: int) -> Column:
    hit_count = F.size("hit_words").cast("bigint")
    return (hit_count > 0) & (100 * hit_count >= min_hit_percent * F.col("n_words"))


def _tokenize() -> Column:
    return matches(ascii_lower(null_to_empty("text")), _WORD_PATTERN).alias("words")


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode `words` into one row per n-gram of `length` words, with its `start` position."""
    exploded = df.withColumn(
        "start", F.explode(index_range(F.size("words") - F.col("length") + 1))
    )
    return exploded.withColumn(
        "window", F.slice("words", F.col("start") + 1, F.col("length"))
    ).drop("words")


def _verify_matches(doc_ngrams: DataFrame, benchmark_ngrams: DataFrame) -> DataFrame:
    """Join document n-grams to benchmark n-grams. Shards run sequentially, so only one set is in memory at a time."""

    def join_shard(shard: DataFrame) -> DataFrame:
        return prefilter(doc_ngrams, shard, "window").join(shard, "window")

    num_shards = benchmark_ngrams.count() // WINDOWS_PER_SHARD + 1
    if num_shards == 1:
        return join_shard(benchmark_ngrams)
    return union_by_name(
        materialize(
            join_shard(
                benchmark_ngrams.filter(
                    F.pmod(F.hash("window"), F.lit(num_shards)) == i
                )
            )
        )
        for i in range(num_shards)
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the key, `n_words`, `hit_words` and `item_ids` of each document that contains a benchmark n-gram."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    length = F.greatest(F.least(F.size("words"), F.lit(window)), F.lit(1))
    item_ngrams = _explode_ngrams(
        benchmark.select("item_id", _tokenize()).withColumn("length", length)
    )
    benchmark_ngrams = materialize(
        item_ngrams.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))
    )
    lengths = sorted(
        length
        for length, in benchmark_ngrams.select(F.size("window")).distinct().collect()
    )

    tokenized = docs.select(*alias_columns(document_key()), _tokenize()).withColumn(
        "n_words", F.size("words").cast("bigint")
    )
    doc_ngrams = _explode_ngrams(
        tokenized.withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
    )
    occurrences = (
        _verify_matches(doc_ngrams, benchmark_ngrams)
        .groupBy(*document_key(), "n_words")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("runs"),
            F.collect_set("item_ids").alias("item_ids"),
        )
    )
    positions = F.transform(
        "runs",
        lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
    )
    return occurrences.select(
        *document_key(),
        "n_words",
        F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit_words"),
        F.sort_array(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"),
    )
