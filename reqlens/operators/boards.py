"""Leaderboard presentation: ranks and pages, success tiers, caller labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions.labels import owner_contact, owner_display_name, success_tier


def ranked(board: DataFrame, key: str) -> DataFrame:
    """Add ``rank`` (1 for the largest request_count, ties by key) to a top-k board.

    The window is unpartitioned, which is only safe because a board is
    already cut to k rows.
    """
    order = Window.orderBy(F.col("request_count").desc(), F.col(key).asc())
    return board.withColumn("rank", F.row_number().over(order))


def leaderboard_page(board: DataFrame, key: str, page: int, page_size: int = 10) -> DataFrame:
    """One 1-based page of a board with absolute ranks and page totals."""
    if isinstance(page, bool) or not isinstance(page, int) or page < 1:
        raise ValueError("page must be an integer >= 1")
    if isinstance(page_size, bool) or not isinstance(page_size, int) or page_size < 1:
        raise ValueError("page_size must be an integer >= 1")
    total = F.count(F.lit(1)).over(Window.partitionBy())
    r = ranked(board, key).withColumn("total_rows", total)
    lo, hi = (page - 1) * page_size, page * page_size
    return (r.where((F.col("rank") > lo) & (F.col("rank") <= hi))
            .withColumn("total_pages", F.ceil(F.col("total_rows") / F.lit(page_size)).cast("int"))
            .select("rank", *board.columns, "total_rows", "total_pages")
            .sortWithinPartitions("rank"))


def success_tiers(board: DataFrame) -> DataFrame:
    """Add ``tier``: 'good' at >= 95, 'warn' at >= 80, else 'bad' (NULL is 'bad')."""
    return board.withColumn("tier", success_tier(F.col("success_rate")))


def user_labels(board: DataFrame) -> DataFrame:
    """Add ``display_name`` and ``contact`` to keyed board rows."""
    return board.withColumns({
        "display_name": owner_display_name(F.col("organization"), F.col("name")),
        "contact": owner_contact(F.col("email"), F.col("api_key")),
    })
