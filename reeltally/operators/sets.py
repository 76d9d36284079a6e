"""Set containment: count each set's supersets without comparing every pair of sets that share an element.

Singletons and sets with a unique element are resolved from element frequencies. Identical sets are deduplicated. Each
remaining set is paired only with larger sets that contain its rarest element, and fully compared only with those that
also contain its second rarest. A frequent element therefore generates no candidates for a set that has a rarer one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import join_skewed
from reeltally.operators.picks import top_n_per_group
from reeltally.sources.scratch import materialize


def with_supersets(
    df: DataFrame, set_id_col: str, element_cols: Sequence[str]
) -> DataFrame:
    """Count each set's distinct elements (`size`), elements in no other set (`unique`) and supersets (`containing`).

    A set counts as its own superset. Elements must not be null. Set equality is determined by a 128-bit hash.
    """
    members_df = materialize(
        df.select(F.col(set_id_col).alias("owner"), *element_cols).distinct()
    )
    members_df = materialize(
        join_skewed(
            members_df,
            members_df.groupBy(*element_cols).agg(F.count("*").alias("holders")),
            element_cols,
        )
    )
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), *element_cols)) for seed in range(2))
    )
    count_aggs = (
        F.count("*").alias("size"),
        F.count_if(F.col("holders") == 1).alias("unique"),
    )
    sets_df = materialize(
        members_df.groupBy("owner").agg(
            *count_aggs, F.min("holders").alias("fewest"), digest.alias("digest")
        )
    )

    distinct_sets_df = sets_df.groupBy("digest", "size", "unique").agg(
        F.min("owner").alias("owner"), F.count("*").alias("equal")
    )
    distinct_sets_df = materialize(
        distinct_sets_df.filter("size > 1").withColumn("is_open", F.col("unique") == 0)
    )
    supersets_df = _find_proper_supersets(
        materialize(
            members_df.join(distinct_sets_df.drop("digest", "unique"), "owner")
        ),
        element_cols,
    )
    probe_sets_df = distinct_sets_df.filter("is_open").join(
        supersets_df, "owner", "left"
    )
    superset_counts_df = probe_sets_df.select(
        "digest", (F.col("equal") + F.zeroifnull("larger")).alias("found")
    )
    superset_count = F.coalesce("found", "fewest").alias("containing")
    return sets_df.join(superset_counts_df, "digest", "left").select(
        F.col("owner").alias(set_id_col), "size", "unique", superset_count
    )


def _find_proper_supersets(
    members_df: DataFrame, element_cols: Sequence[str]
) -> DataFrame:
    """Count proper supersets as `larger` for each `is_open` set that has any. Input sets must be deduplicated."""
    probe_df = members_df.filter("is_open")
    index_df = members_df.selectExpr(
        "owner AS other", "size AS other_size", "equal", *element_cols
    )
    rarest_df = top_n_per_group(
        probe_df, ["owner"], ["holders", *element_cols], 2, "rank"
    )

    def match_elements(pairs_df: DataFrame, elements_df: DataFrame) -> DataFrame:
        pair_elements_df = pairs_df.join(
            elements_df.select("owner", *element_cols), "owner"
        )
        return pair_elements_df.join(
            index_df, ["other", *element_cols], "left_semi"
        ).drop(*element_cols)

    rarest_matches_df = join_skewed(
        rarest_df.filter("rank = 1").select("owner", "size", *element_cols),
        index_df,
        element_cols,
    )
    candidates_df = match_elements(
        rarest_matches_df.filter("other_size > size").drop(*element_cols),
        rarest_df.filter("rank = 2"),
    )
    overlap_counts_df = (
        match_elements(candidates_df, probe_df)
        .groupBy("owner", "other", "size", "equal")
        .count()
    )
    return (
        overlap_counts_df.filter("count = size")
        .groupBy("owner")
        .agg(F.sum("equal").alias("larger"))
    )
