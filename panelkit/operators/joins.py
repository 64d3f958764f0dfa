"""Joins that keep partitions balanced when the join key is skewed or one side is arbitrarily large."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from panelkit.functions.frames import with_columns, create_local_dataframe
from panelkit.session import get_shuffle_partitions
from panelkit.storage.scratch import materialize

# A join key with more rows than this is treated as skewed and salted across several tasks.
ROWS_PER_SALT = 20_000

# Up to this many variants are inlined in the query plan as a literal; more are joined in blocks of about this size.
VARIANTS_PER_BLOCK = 1_000


def look_up(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that has at most one row per join key, salting the keys that are skewed in ``rows``.

    Rows with a skewed key, including a null key, are salted by a hash of ``spread_by``, and only that key's
    lookup row is replicated. The number of salted keys is capped at the shuffle partition count, which bounds the
    broadcast: any remaining key has fewer rows than an average partition.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    key_counts_df = rows.groupBy(expr(f"xxhash64({', '.join(on)}) AS _key")).count()
    skewed_keys = (
        key_counts_df.filter(f"count > {ROWS_PER_SALT}")
        .orderBy(desc("count"), "_key")
        .take(num_partitions)
    )
    if not skewed_keys:
        return rows.join(lookup_df, list(on), "left")
    salt_counts = [
        (key, min(math.ceil(count / ROWS_PER_SALT), 4 * num_partitions))
        for key, count in skewed_keys
    ]
    salt_counts_df = broadcast(
        create_local_dataframe(spark, salt_counts, "_key BIGINT, _salts INT")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = (
            df.withColumn("_key", xxhash64(*on))
            .join(salt_counts_df, "_key", "left")
            .fillna({"_salts": 1})
        )
        return with_columns(joined_df, {"_salt": salt_expr}).drop("_key", "_salts")

    salted_df = add_salt(rows, f"pmod(hash({', '.join(spread_by)}), _salts)")
    cast_lookup_df = with_columns(
        lookup_df,
        {name: f"CAST({name} AS {dtype})" for name, dtype in rows.select(*on).dtypes},
    )
    return salted_df.join(
        add_salt(cast_lookup_df, "explode(sequence(0, _salts - 1))"),
        [*on, "_salt"],
        "left",
    ).drop("_salt")


def fan_out(
    rows: DataFrame, variants_df: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Cross-join ``rows`` with a table of variants, such as what-if scenarios.

    A small set of variants is inlined, without a shuffle. Otherwise, variants are hashed into blocks and rows into
    stripes by ``spread_by``; an equi-join then distributes the (stripe, block) pairs across tasks.
    """
    head_rows = variants_df.select(to_json(struct("*"))).take(VARIANTS_PER_BLOCK + 1)
    if len(head_rows) <= VARIANTS_PER_BLOCK:
        variants_json = lit(f"[{','.join(variant for (variant,) in head_rows)}]")
        return rows.select(
            "*", inline(from_json(variants_json, ArrayType(variants_df.schema)))
        )
    variants_df = materialize(variants_df)
    num_blocks = math.ceil(variants_df.count() / VARIANTS_PER_BLOCK)
    num_stripes = get_shuffle_partitions(rows.sparkSession)

    def hash_to_bucket(num_buckets: int, columns: Sequence[str]) -> str:
        return f"pmod(hash({', '.join(columns)}), {num_buckets})"

    def explode_buckets(num_buckets: int) -> str:
        return f"explode(sequence(0, {num_buckets - 1}))"

    left_df = with_columns(
        rows,
        {
            "_stripe": hash_to_bucket(num_stripes, spread_by),
            "_block": explode_buckets(num_blocks),
        },
    )
    right_df = with_columns(
        variants_df,
        {
            "_stripe": explode_buckets(num_stripes),
            "_block": hash_to_bucket(num_blocks, variants_df.columns),
        },
    )
    return left_df.join(right_df, ["_stripe", "_block"]).drop("_stripe", "_block")
