"""Personal data in texts: known forms, and terms that give away whom a text is about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.llm.storage import saved

#: In the order in which spans that start together are listed; ``term`` is found by co-occurrence.
KINDS = ("email", "ip", "card", "phone", "term")
#: Pattern of each kind, and a simpler one without which it can't match. The possessive ``++`` changes no match, as
#: the character after such a run is never part of it. It saves time, and a repeated group without it would recurse
#: once per repetition, which long runs of numbers turn into a stack overflow. A match may only start where a run of
#: its characters does, or where the last match ended, so a long run without a match is read once and not once from
#: each of its characters. Shorter numbers than a card's are no matches to begin with.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)", r"[0-9]\.[0-9]"),
    "card": (r"[0-9]([\x20-]?[0-9]){11,}+", "[0-9]([ -]?[0-9]){11}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
#: A word that may reveal a value.
WORD = r"[\p{L}\p{M}]{3,}"
#: Characters of a text that are searched for words together; a piece goes on to the end of its last word.
PIECE = r"(?s).{1,1000}[\p{L}\p{M}]*+"
#: What ends a sentence.
SENTENCE_END = r"(?<=[.!?])\s+|\n+"
#: Share of a value's information that a term must disclose to be removed with it.
DISCLOSURE = 0.8


def _matches(text: Column, pattern: str) -> Column:
    """``start, end, value`` of all matches in a text, in code points.

    The pieces between matches and the matches themselves, in turn, make up the text; their lengths give the
    positions.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"))
    kind = "array<struct<start:int,end:int,value:string>>"

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        match = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(part["value"].isNull(), state["found"]).otherwise(
                            F.concat(state["found"], match)).cast(kind).alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))
    return F.aggregate(parts, empty, step, lambda state: state["found"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike(
            "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        doubled = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""),
                              lambda c, i: c.cast("int") * (1 + i % 2))
        luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0
        return F.length(digits).between(12, 19) & luhn
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans of e-mail and IP addresses, card and phone numbers: ``start, rank, end, kind, value``, sorted."""
    return F.array_sort(F.concat(*[_spans_of_kind(text, kind) for kind in PATTERNS]))


def _spans_of_kind(text: Column, kind: str) -> Column:
    pattern, needs = PATTERNS[kind]
    found = F.filter(_matches(text, pattern), lambda m: _valid(kind, m["value"]))
    spans = F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"),
        F.lit(kind).alias("kind"), m["value"].alias("value")))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    return F.when(text.rlike(needs), spans).otherwise(none)


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower))


def _words_near_values(text: Column) -> Column:
    """The distinct words of the sentences that hold something of a known form, in lower case."""
    forms = "|".join(pattern for pattern, _ in PATTERNS.values())
    return _words(F.array_join(F.filter(F.split(text, SENTENCE_END), lambda sentence: sentence.rlike(forms)), " "))


def _places(text: Column, spans: Column, terms: Column) -> Column:
    """A span for each occurrence of one of the ``terms`` in a text, except inside the ``spans`` given."""
    kind = "array<struct<at:int,piece:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("pieces"))
    pieces = F.aggregate(F.regexp_extract_all(text, F.lit(PIECE), 0), start, lambda state, piece: F.struct(
        (state["at"] + F.length(piece)).alias("at"),
        F.concat(state["pieces"], F.array(F.struct(state["at"].alias("at"), piece.alias("piece")))).cast(kind).alias("pieces")),
        lambda state: state["pieces"])
    searched = F.transform(pieces, lambda p: F.struct(
        p["at"].alias("at"), F.array_intersect(_words(p["piece"]), terms).alias("terms"), p["piece"].alias("piece"),
        F.filter(spans, lambda s: (s["end"] > p["at"]) & (s["start"] < p["at"] + F.length(p["piece"]))).alias("spans")))

    def marked(p: Column) -> Column:
        words = F.filter(_matches(p["piece"], WORD), lambda m: F.array_contains(p["terms"], F.lower(m["value"])))
        placed = F.transform(words, lambda m: F.struct(
            (p["at"] + m["start"]).alias("start"), F.lit(KINDS.index("term")).alias("rank"),
            (p["at"] + m["end"]).alias("end"), F.lit("term").alias("kind"), F.lower(m["value"]).alias("value")))
        return F.filter(placed, lambda m: ~F.exists(
            p["spans"], lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])))

    return F.flatten(F.transform(F.filter(searched, lambda p: F.size(p["terms"]) > 0), marked))


def _reveals(both: Column, total: int) -> Column:
    """Whether a term in ``n_term`` documents, ``both`` of them with a value in ``n_value``, reveals the value."""
    hidden = F.log(total / F.col("n_value"))
    left = F.log((F.col("n_term") + 1) / (both + F.col("n_value") / total))
    return (hidden > 0) & (left <= (1 - DISCLOSURE) * hidden)


def revealing_terms(texts: DataFrame, holding: DataFrame) -> DataFrame:
    """``doc, terms``: the words of a text that tell most of what there is to know about a value it holds.

    ``texts`` are all texts; ``holding`` has ``doc``, ``values``, ``words`` and ``near`` of those with values: all
    words, and those in sentences with a value. Both are counted by whole document: a value v in n(v) of N documents, a term t in n(t), and both in n(t, v).
    Knowing that a document holds v is worth log(N / n(v)) bits. A text with t holds v with the probability
    (n(t, v) + n(v) / N) / (n(t) + 1), as if one more document with t were known that holds v as often as any
    other does. Terms that give away ``DISCLOSURE`` of the bits or more count. In a single document, every
    rare word stands with every rare value by chance, so there the word must also share a sentence with a value.

    Values that stand in the same documents have the same terms, so they are counted as one, known by their
    number of documents and two checksums of the ids. Terms too frequent or too rare to reveal a value even if
    they always stood with it are left out before pairs are counted.
    """
    total = texts.count()
    held = holding.select("doc", F.explode("values").alias("value")).distinct()
    values = held.groupBy("value").agg(F.count("*").alias("n_value"), F.bit_xor(F.xxhash64("doc")).alias("x"),
                                       F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("y"))
    groups = held.join(values, "value").select("doc", "n_value", "x", "y").distinct()
    counts = texts.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    found = F.concat(*[F.transform(words, lambda w: F.struct(w.alias("term"), F.lit(near).alias("near")))
                       for words, near in ((F.array_except("words", "near"), False), (F.col("near"), True))])
    words = (holding.select("doc", F.inline(found)).groupBy("doc", "term").agg(F.max("near").alias("near"))
             .join(counts, "term"))
    pairs = saved(words.join(groups, "doc").where(_reveals(F.least("n_value", "n_term"), total)), "terms-with-values")
    pair = ["term", "n_term", "n_value", "x", "y"]
    revealing = pairs.groupBy(*pair).agg(F.count("*").alias("both")).where(_reveals(F.col("both"), total))
    return pairs.join(revealing, pair).where("near OR both > 1").groupBy("doc").agg(F.collect_set("term").alias("terms"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text, and of terms that reveal it.

    Returns one row per row of ``docs``: ``doc_id``, ``text`` and ``spans``, an array of ``start, rank, end,
    kind, value`` sorted by start and then by kind. Positions are code points, ends exclusive. A term is
    marked wherever it stands in a text that holds a value it reveals (see ``revealing_terms``), however rare the
    value; words inside other spans are not marked again. Null texts count as empty. Rows that repeat an id share
    the terms found in any of them; a null id gets no terms. An empty table gives an empty result; further columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    marked = texts.withColumn("spans", base_spans(F.col("text")))
    holding = saved(marked.where((F.size("spans") > 0) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("doc"), F.array_distinct(F.transform("spans", lambda s: s["value"])).alias("values"),
        _words(F.col("text")).alias("words"), _words_near_values(F.col("text")).alias("near")), "texts-with-values")
    terms = revealing_terms(texts, holding)
    places = _places(F.col("text"), F.col("spans"), F.col("terms"))
    return marked.join(terms, marked.doc_id == terms.doc, "left").select(
        "doc_id", "text", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(
            F.array_sort(F.concat("spans", places))).alias("spans"))


def sanitised(found: DataFrame) -> DataFrame:
    """The texts of ``find_personal_data`` with each span replaced by its kind in brackets.

    Spans that overlap are replaced together, under the kind of the first.
    """
    def step(state: Column, s: Column) -> Column:
        new = F.concat(state["out"], F.col("text").substr(state["at"] + 1, s["start"] - state["at"]),
                       F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], new).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("spans", start, step, lambda s: F.concat(s["out"], F.col("text").substr(
        s["at"] + 1, F.length("text"))))
    return found.select("doc_id", F.when(F.size("spans") == 0, F.col("text")).otherwise(clean).alias("text"))
