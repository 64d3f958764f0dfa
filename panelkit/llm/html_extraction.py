"""Extract article text from web pages using per-host voting on DOM paths.

Each page votes for the path of its highest-scoring container. Spark aggregates the votes by host, then each page is
parsed again using its host's winning paths. This finds the article even when comments or teasers outscore it.
Blocks whose text repeats across many distinct articles on a host are treated as boilerplate, whatever their names.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelkit.llm.frames import require, temp_column_name, with_struct_fields
from panelkit.llm.html_pages import Page
from panelkit.llm.text import sanitize_text
from panelkit.operators.joins import look_up
from panelkit.storage.scratch import materialize

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
VOTE_SCHEMA = (
    "struct<general: string, exact: string, article: bigint, blocks: array<bigint>>"
)
# Broadcast the host paths table up to this size to avoid shuffling the pages. Above it, use a salted join on host.
BROADCAST_BYTES = 32 << 20


def learn_host_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1, min_repeats: int = 3
) -> DataFrame:
    """Return each ``host`` with its article ``paths`` (most votes first, then by name) and ``boilerplate`` hashes.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total, which keeps the list short even
    for hosts with several templates. A general path is preceded by any of its exact variants that also qualify, as
    happens when numbered classes are part of the layout. A block is boilerplate if it appears with at least
    ``min_repeats`` distinct articles and also meets ``min_share``. Pages without a host or text do not vote.
    Duplicate rows each cast a vote.
    """
    require(0 < min_share <= 1, "min_share must be above 0 and at most 1.")
    vote_type = to_arrow_type(DataType.fromDDL(VOTE_SCHEMA))

    @arrow_udf(VOTE_SCHEMA)
    def vote(htmls: pa.Array) -> pa.Array:
        return pa.array([Page(html.as_py()).ballot() for html in htmls], vote_type)

    page_votes = pages.select(
        _extract_host().alias("host"),
        vote.asNondeterministic()(sanitize_text("html")).alias("own"),
    )
    vote_sql = (
        "named_struct('general', {}, 'path', {}, 'block', {}, 'article', {})".format
    )
    paths_sql = f"transform(array_distinct(array(own.general, own.exact)), path -> {vote_sql('own.general', 'path', 0, 0)})"
    blocks_sql = f"transform(own.blocks, block -> {vote_sql('NULL', 'NULL', 'block', 'own.article')})"
    votes = page_votes.dropna(subset=["host", "own.general"]).selectExpr(
        "host", f"inline({paths_sql} || {blocks_sql})"
    )
    vote_counts = materialize(
        votes.groupBy(*votes.columns).agg(count("*").alias("votes"))
    )
    host_totals = (
        vote_counts.where("path = general")
        .groupBy("host")
        .agg(F.sum("votes").alias("total"))
    )

    def filter_by_votes(
        candidates: DataFrame, min_count: int, salt_col: str
    ) -> DataFrame:
        with_totals = look_up(
            candidates.where(col("votes") >= min_count),
            host_totals,
            ["host"],
            [salt_col],
        )
        return with_totals.where(col("votes") >= min_share * col("total")).repartition(
            "host"
        )

    rank_sql = "(-max(votes) OVER (PARTITION BY host, general), general, path = general, -votes, path) AS rank"
    ranked_paths = filter_by_votes(
        vote_counts.where("path IS NOT NULL"), min_votes, "path"
    ).selectExpr("host", rank_sql)
    paths = ranked_paths.groupBy("host").agg(
        expr("sort_array(collect_list(rank)).path AS paths")
    )
    block_counts = (
        vote_counts.where("path IS NULL")
        .groupBy("host", "block")
        .agg(count("*").alias("votes"))
    )
    boilerplate = (
        filter_by_votes(block_counts, min_repeats, "block")
        .groupBy("host")
        .agg(collect_list("block").alias("keys"))
    )
    return paths.join(boilerplate, "host", "left").selectExpr(
        "host", "paths", "coalesce(keys, array()) AS boilerplate"
    )


def extract_articles(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add the article ``text``, its length ``n_chars`` and its DOM ``path`` to each row.

    Requires ``url`` and ``html`` columns. ``paths`` is the output of ``learn_host_paths`` and is learned from ``pages``
    by default. Pages with no host, or only boilerplate or no text at their host's paths, fall back to their own best
    container. Character references are decoded, and block boundaries and whitespace runs collapse to a single space.
    HTML that is null, empty or has no article yields empty text and a null path. Score ties go to the first container
    in document order. Duplicate rows are preserved, existing output columns are overwritten, and empty input returns
    an empty result.
    """

    @arrow_udf("struct<text: string, n_chars: bigint, path: string>")
    def extract(
        htmls: pa.Array, host_paths: pa.Array, boilerplate: pa.Array
    ) -> pa.Array:
        rows = zip(htmls, host_paths.to_pylist(), boilerplate.to_pylist())
        articles = (
            Page(html.as_py()).main_text(row_paths or [], set(hashes or ()))
            for html, row_paths, hashes in rows
        )
        result_type = pa.struct(
            {"text": pa.string(), "n_chars": pa.int64(), "path": pa.string()}
        )
        return pa.array(
            [(text, len(text), path) for text, path in articles], result_type
        )

    paths = materialize(
        learn_host_paths(pages)
        if paths is None
        else paths.select("host", "paths", "boilerplate")
    )
    (estimated_bytes,) = paths.selectExpr(
        "sum(96 + octet_length(host || array_join(paths, '')) + 8 * size(boilerplate))"
    ).first()
    keyed_pages = pages.select(struct("*").alias("page"), _extract_host().alias("host"))
    if (estimated_bytes or 0) <= BROADCAST_BYTES:
        joined = keyed_pages.join(broadcast(paths), "host", "left")
    else:
        joined = look_up(keyed_pages, paths, ["host"], ["page.url", "page.html"])
    paths_col = temp_column_name()
    hashes_col = temp_column_name()
    unpacked = joined.select(
        "page.*", col("paths").alias(paths_col), col("boilerplate").alias(hashes_col)
    )
    return with_struct_fields(
        unpacked,
        extract.asNondeterministic()(sanitize_text("html"), paths_col, hashes_col),
    ).drop(paths_col, hashes_col)


def _extract_host() -> Column:
    return nullif(regexp_extract(lower("url"), HOST_PATTERN, 1), lit(""))
