"""Personal data in texts, and the words that give it away.

Two steps find what to sanitise:

1. *Entities*: e-mail addresses, IP addresses, payment card and phone numbers, by pattern and
   check digit.
2. *Revealing terms*: words that, over the whole corpus, hardly occur except beside one entity,
   such as a nickname next to an address. With p(e) the share of documents holding entity e and
   p(e|t) the share of the occurrences of term t that lie beside e, the term discloses
   ``PMI(t, e) / IC(e) = 1 - log p(e|t) / log p(e)`` of the entity's information: 1 when the term
   occurs nowhere else, 0 when it tells nothing. Terms above ``generalise_at`` are replaced by a
   label and those above ``remove_at`` removed, wherever they occur.

A term needs the evidence of several different texts, be the phrase around the entity always the
same. Copies and near copies count as one text: they agree in at least one of three min-hashes over
their runs of three words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.llm.bitmaps import key_filter, passes

#: Patterns by kind, in the order of reports. Loops that cannot need to give back characters are
#: possessive, and an address starts where its run of characters does, so that long texts
#: without a match are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word, for terms: letters and digits.
_GAPS = r"[^\p{L}\p{N}]+"
_BYTE = r"0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: How far from an entity a word may stand, in characters, to count as beside it.
CONTEXT_CHARS = 80
#: Fewest letters of a revealing term. Shorter words are mostly particles.
LEAST_LETTERS = 3
BROADCAST_TERMS = 100_000
_BLOCK = 256
_CHUNK_CHARS = 4096
_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once: in a lambda, an expression is computed for every element."""
    return F.transform(F.array(value), then)[0]


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """All running results of ``combine`` over an array: ``[a, a·b, a·b·c, …]``.

    An array that grows in a fold is copied for every element, so it is done in blocks, then over blocks.
    """

    def run(part: Column) -> Column:
        grown = lambda done, x: F.concat(done, F.array(F.coalesce(combine(F.get(done, F.size(done) - 1), x), x)))
        return F.aggregate(part, F.array().cast("array<int>"), grown)

    def joined(blocks: Column) -> Column:
        def moved(totals: Column) -> Column:
            return F.transform(
                blocks, lambda block, i: F.transform(block, lambda x: F.coalesce(combine(F.get(totals, i - 1), x), x))
            )

        return F.flatten(_with(run(F.transform(blocks, lambda block: F.element_at(block, -1))), moved))

    def cut(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / _BLOCK).cast("int")), lambda i: run(F.slice(x, i * _BLOCK + 1, _BLOCK)))

    return _with(values, lambda x: F.when(F.size(x) > 0, _with(cut(x), joined)).otherwise(x))


def _added(a: Column, b: Column) -> Column:
    return a + b


def _later(a: Column, b: Column) -> Column:
    return F.when(a.isNotNull(), F.greatest(a, b))


def _earlier(a: Column, b: Column) -> Column:
    return F.when(a.isNotNull(), F.least(a, b))


def _chunks(text: Column) -> Column:
    """``text`` in pieces, for :func:`_between`: reading at a place far into a text passes over all before it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), F.lit(0))


def _between(chunks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` up to ``end`` of the text that ``chunks`` were cut from."""
    first = F.floor(start / _CHUNK_CHARS).cast("int")
    several = F.slice(chunks, first + 1, F.floor(end / _CHUNK_CHARS).cast("int") - first + 1)
    return F.substr(F.array_join(several, ""), start % _CHUNK_CHARS + 1, end - start)


def _located(text: Column, pattern: Column, matches: Column, kind: str) -> Column:
    """Where the ``matches`` of ``pattern`` lie in ``text``: what is between them tells."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    ends = _scan(F.zip_with(gaps, matches, lambda gap, value: F.length(gap) + F.length(value)), _added)
    placed = F.zip_with(
        matches,
        ends,
        lambda value, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
        ),
    )
    return F.when(F.size(matches) > 0, placed.cast(_SPAN)).otherwise(F.array().cast(_SPAN))


def find_entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, text, entities): spans (kind, start, end, value) ordered by kind and start.

    Positions count code points, the end is exclusive. Matches are leftmost and do not overlap
    within a kind; a match that fails its check is dropped. A null text has no entities.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        rows = rows.withColumn(f"_{kind}", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))

    def spans_of(kind: str, pattern: str) -> Column:
        located = _located(F.col("text"), F.lit(pattern), F.col(f"_{kind}"), kind)
        return F.filter(located, lambda s: _valid(kind, s["value"]))

    spans = [spans_of(kind, pattern) for kind, pattern in PATTERNS.items()]
    return rows.select("id", F.xxhash64("text").alias("text_hash"), "text", F.concat(*spans).alias("entities"))


def _terms(text: Column, least_letters: int) -> Column:
    return F.filter(F.split(F.lower(text), _GAPS, -1), lambda w: F.length(w) >= least_letters)


def _surroundings(chunks: Column, span: Column, context_chars: int, least_letters: int) -> Column:
    """The words beside ``span``; those cut off at the far ends are left out."""
    left = _between(chunks, F.greatest(span["start"] - context_chars, F.lit(0)), span["start"])
    left = F.when(span["start"] > context_chars, F.regexp_replace(left, r"^\S*", "")).otherwise(left)
    right = _between(chunks, span["end"], span["end"] + context_chars)
    right = F.when(F.length(right) == context_chars, F.regexp_replace(right, r"\S*$", "")).otherwise(right)
    return F.struct(_terms(left, least_letters).alias("left"), _terms(right, least_letters).alias("right"))


def _sketch(runs: Column) -> Column:
    """Three min-hashes of the hashed word runs of a text."""
    least = [F.array_min(F.transform(runs, lambda run, salt=salt: F.xxhash64(run, F.lit(salt)))) for salt in range(3)]
    return F.struct(*[value.alias(name) for name, value in zip("abc", least)])


def revealing_terms(
    found: DataFrame,
    contexts: DataFrame,
    generalise_at: float = 0.9,
    remove_at: float = 0.97,
    different_texts: int = 4,
    least_letters: int = LEAST_LETTERS,
) -> DataFrame:
    """(term, action) of the words that disclose an entity; ``action`` is generalise or remove.

    ``contexts`` has one row per entity occurrence: (id, entity, words, sketch). The evidence must
    come from ``different_texts`` texts at least.
    """
    beside = contexts.select("entity", "sketch.*", F.explode(F.array_distinct(F.concat("words.left", "words.right"))).alias("term"))
    n = F.sum("n").alias("n")
    pairs = (
        beside.groupBy("entity", "term", "a", "b", "c").agg(F.count("*").alias("n"))
        # Of the texts that agree in one hash, one stays to be compared by the next.
        .groupBy("entity", "term", "a").agg(F.min(F.struct("b", "c")).alias("text"), n)
        .groupBy("entity", "term", "text.b").agg(F.min("text.c").alias("c"), n)
        .groupBy("entity", "term").agg(F.count_distinct("c").alias("texts"), F.sum("n").alias("n_beside"))
        .filter(F.col("texts") >= different_texts)
        .checkpoint()
    )
    small = pairs.count() <= BROADCAST_TERMS
    wanted = pairs.select("term").distinct()
    totals = (
        found.select(F.explode(_terms(F.col("text"), least_letters)).alias("term"))
        .join(F.broadcast(wanted) if small else wanted, "term", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    entities = contexts.groupBy("entity").agg(F.count_distinct("id").alias("n_docs"))
    n_all = max(found.count(), 1)
    known = F.least(F.col("n_beside") / F.col("n_term"), F.lit(1.0))
    disclosed = 1 - F.log(known) / F.log(F.col("n_docs") / F.lit(n_all))
    return (
        pairs.join(totals, "term")
        .join(entities, "entity")
        .filter(F.col("n_docs") < n_all)
        .groupBy("term")
        .agg(F.max(disclosed).alias("disclosed"))
        .filter(F.col("disclosed") >= generalise_at)
        .select("term", F.when(F.col("disclosed") >= remove_at, "remove").otherwise("generalise").alias("action"))
    )


def _term_spans(found: DataFrame, terms: DataFrame, small: bool, least_letters: int) -> DataFrame:
    """(id, text_hash, terms): the spans of revealing terms in the documents that have any."""
    holders = (
        found.select("id", "text_hash", F.explode(F.array_distinct(_terms(F.col("text"), least_letters))).alias("term"))
        .join(F.broadcast(terms) if small else terms, "term")
        .groupBy("id", "text_hash", "action")
        .agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("any_of"))
        .checkpoint()
    )
    key = [F.col("id"), F.col("text_hash")]
    texts = passes(found, key, key_filter(holders.select("id", "text_hash")), "wanted").filter("wanted")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("any_of"), F.lit(r")(?![\p{L}\p{N}])"))
    spans = (
        texts.select("id", "text_hash", "text")
        .distinct()
        .join(holders, ["id", "text_hash"])
        .withColumn("pattern", pattern)
        .withColumn("matches", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
        .withColumn("spans", _located(F.col("text"), F.col("pattern"), F.col("matches"), "term"))
    )
    # The value of a term's span is what becomes of it.
    acted = F.transform("spans", lambda s: s.withField("value", F.col("action")))
    return spans.groupBy("id", "text_hash").agg(F.flatten(F.collect_list(acted)).alias("terms"))


def _outside(entities: Column, terms: Column) -> Column:
    """The ``terms`` that overlap none of the ``entities``, by start."""
    far = F.lit(2**31 - 1)
    is_term = lambda s: s["kind"] == "term"
    in_order = F.array_sort(F.concat(entities, terms), lambda a, b: a["start"] - b["start"])

    def kept(spans: Column) -> Column:
        before = _scan(F.transform(spans, lambda s: F.when(is_term(s), 0).otherwise(s["end"])), _later)
        after = F.reverse(_scan(F.reverse(F.transform(spans, lambda s: F.when(is_term(s), far).otherwise(s["start"]))), _earlier))
        room = F.zip_with(before, after, lambda b, a: F.struct(b.alias("from"), a.alias("to")))
        free = lambda s, r: F.when(is_term(s) & (r["from"] <= s["start"]) & (r["to"] >= s["end"]), s)
        return F.filter(F.zip_with(spans, room, free), lambda s: s.isNotNull())

    return F.when(F.size(terms) > 0, _with(in_order, kept)).otherwise(F.array().cast(_SPAN))


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    context_chars: int = CONTEXT_CHARS,
    least_letters: int = LEAST_LETTERS,
    **thresholds: float,
) -> DataFrame:
    """One row per document: id, text_hash and spans (kind, start, end, value).

    Entities come first, by kind and start, then revealing terms (kind ``term``; their value is
    the action, ``generalise`` or ``remove``) outside the entities, by start. A document without
    personal data has an empty list.

    A revealing term has ``least_letters`` letters or more, and stands at most ``context_chars`` characters from
    the entities it gives away; it is then found wherever it occurs. ``thresholds`` are those of
    :func:`revealing_terms`.
    """
    found = find_entities(docs, id_col, text_col)
    # Columns of their own, so that a text is split once and not once per word.
    has_any = F.size("entities") > 0
    found = found.withColumn("chunks", F.when(has_any, _chunks(F.col("text")))).withColumn("hashes", F.when(has_any, F.transform(F.split(F.lower("text"), _GAPS, -1), lambda w: F.xxhash64(w))))
    runs = F.transform("hashes", lambda h, at: F.xxhash64(h, F.get("hashes", at + 1), F.get("hashes", at + 2)))
    narrow = found.withColumn("runs", runs).select(
        "id",
        "text_hash",
        "entities",
        F.transform(
            "entities",
            lambda s: F.struct(
                F.xxhash64(s["kind"], s["value"]).alias("entity"),
                _surroundings(F.col("chunks"), s, context_chars, least_letters).alias("words"),
            ),
        ).alias("contexts"),
        _sketch(F.col("runs")).alias("sketch"),
    ).checkpoint()
    contexts = narrow.select("id", "sketch", F.explode("contexts").alias("c")).select("id", "c.entity", "c.words", "sketch")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    terms = revealing_terms(texts, contexts, least_letters=least_letters, **thresholds).checkpoint()
    term_spans = _term_spans(texts, terms, terms.count() <= BROADCAST_TERMS, least_letters)
    outside = _outside(F.col("entities"), F.coalesce("terms", F.array().cast(_SPAN)))
    return narrow.join(term_spans, ["id", "text_hash"], "left").select(
        F.col("id").alias(id_col), "text_hash", F.concat(F.col("entities"), outside).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with its ``spans`` taken out: entities and generalised terms leave a label such as
    ``[EMAIL]``, removed terms nothing. Of overlapping spans the first one's label stands for all."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    label = lambda s: F.when(s["value"].eqNullSafe("remove") & (s["kind"] == "term"), "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))

    def pieces(x: Column) -> Column:
        """What is left before each span, with the span's label, and the rest of the text."""
        at = lambda i: F.coalesce(F.get(x["ends"], i - 1), F.lit(0))
        before = F.transform(
            x["spans"],
            lambda s, i: F.when(s["start"] < at(i), "").otherwise(F.concat(_between(x["chunks"], at(i), s["start"]), label(s))),
        )
        last = F.coalesce(F.element_at(x["ends"], -1), F.lit(0))
        return F.concat(F.array_join(before, ""), _between(x["chunks"], last, F.length(text)))

    parts = lambda spans: F.struct(
        spans.alias("spans"), _scan(F.transform(spans, lambda s: s["end"]), _later).alias("ends"), _chunks(text).alias("chunks")
    )
    return F.when(F.size(spans) > 0, _with(_with(ordered, parts), pieces)).otherwise(text)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **thresholds: float) -> DataFrame:
    """One row per document: id and its text without personal data (empty for null)."""
    found = find_personal_data(docs, id_col, text_col, **thresholds).distinct()
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    same = texts["_id"].eqNullSafe(found[id_col]) & (F.xxhash64("_text") == found["text_hash"])
    return texts.join(found, same).select(F.col("_id").alias(id_col), redact(F.col("_text"), F.col("spans")).alias(text_col))
