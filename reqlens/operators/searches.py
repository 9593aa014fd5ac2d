"""What callers search for, read from the query part of requested URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.operators.usage import between

#: The replacement character, as it stands in a text and as a URL escapes it.
REPLACED = r"\x{FFFD}|%[Ee][Ff]%[Bb][Ff]%[Bb][Dd]"


def decoded(text: Column) -> Column:
    """``text`` with ``+`` as a space and percent escapes as UTF-8; unchanged if an escape is cut short or no UTF-8.

    Decoding puts the replacement character where bytes are no UTF-8, so a text that has more of them afterwards
    could not be decoded.
    """
    plain = F.try_url_decode(text)
    broken = text.rlike("%(?![0-9A-Fa-f]{2})") | (
        F.regexp_count(plain, F.lit(r"\x{FFFD}")) > F.regexp_count(text, F.lit(REPLACED)))
    return F.when(broken, text).otherwise(F.coalesce(plain, text))


def searched_terms(url: Column, name: str) -> Column:
    """The distinct terms of all parameters called ``name``: decoded, in lower case, with single spaces."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    sent = F.filter(F.split(query, "&"), lambda piece: piece.startswith(f"{name}="))
    terms = F.transform(sent, lambda piece: F.trim(F.regexp_replace(
        F.lower(decoded(F.substring(piece, len(name) + 2, 2**31 - 1))), r"(?U)\s+", " ")))
    return F.array_distinct(F.filter(terms, lambda term: term != ""))


def search_terms(log: DataFrame, start=None, end=None, name: str = "search") -> DataFrame:
    """Requests and keys per search term in ``start <= ts < end``; each distinct URL of a key is parsed once."""
    urls = (between(log, start, end).where(F.col("url").contains(f"{name}=")).groupBy("url", "api_key")
            .agg(F.sum("weight").alias("n")))
    terms = urls.select(F.explode(searched_terms(F.col("url"), name)).alias("term"), "api_key", "n")
    return terms.groupBy("term").agg(F.sum("n").alias("request_count"),
                                     F.count_distinct(F.nullif(F.col("api_key"), F.lit(""))).alias("key_count"))
