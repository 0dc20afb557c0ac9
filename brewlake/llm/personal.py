"""Personal data in documents: well-formed identifiers, and those their context gives away.

Emails, IP addresses, card and phone numbers are found by their form. They are the seeds
of a search for identifiers of other forms: the last two words before an identifier are a
pattern, the last word alone is another, and patterns and the values seen behind them make a graph. Words that
mostly stand before something else, such as "the", are no patterns. A pattern is worth
the share of its values that are identifiers, a value as much as its best patterns, and
rounds of this let patterns vouch for values no form describes. All steps are
built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Form of each kind, written so that a search takes time in proportion to the text: runs are taken whole, and
#: only started at their beginning or where the last match ended.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kind of the identifiers found by their context.
CONTEXTUAL = "id"
#: Words that may be identifiers of another form, or numbers in groups: at least this many characters, some of them digits.
CANDIDATE = r"(?<!\S)(?:[(]?[0-9][0-9()/-]*+(?:\x20[(]?[0-9][0-9()/-]*+){1,7}+(?![^\s.,;:!?\"'>\]])|[^\s0-9]*+[0-9]\S*+)"
CANDIDATE_CHARACTERS, CANDIDATE_DIGITS = 6, 4
#: Characters before an identifier in which its pattern, the last two words or the only one, is looked for.
CONTEXT_CHARACTERS = 60
#: Patterns up to which they are sent to every task to be counted; more of them are joined by a shuffle.
SENT_PATTERNS = 500_000
SPAN = "struct<kind:string,start:int,end:int,value:string,pattern:string>"


def _found(text: Column, kind: str, form: str) -> Column:
    """Every match of a form as ``kind, start, end, value, pattern``; positions count characters, end exclusive."""
    parts = F.arrays_zip(F.split(text, form, -1).alias("gap"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("value"))
    nothing = F.array().cast(f"array<{SPAN}>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        context = F.substring(text, F.greatest(F.lit(1), start - CONTEXT_CHARACTERS + 1), F.least(start, F.lit(CONTEXT_CHARACTERS)))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"),
                        F.lower(F.regexp_extract(context, r"((?:\S+\s+)?\S+)[\s\"'(<\[]*$", 1)).alias("pattern"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), done["spans"]).otherwise(
            F.array_append(done["spans"], span)).cast(f"array<{SPAN}>").alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(span: Column) -> Column:
    """The checks a form leaves open: parts of an address, the number of digits, and a card's check digit."""
    digits = _digits(span["value"])
    number = F.length(digits)
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    luhn = F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: doubled(F.coalesce(d.try_cast("int"), F.lit(0)), i)),
                       F.lit(0), lambda a, b: a + b) % 10 == 0
    parts = F.forall(F.split(span["value"], r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) < 4) & F.forall(
        F.split(span["value"], r"\."), lambda p: F.coalesce(F.right(p, F.lit(3)).try_cast("int"), F.lit(0)) <= 255)
    return (F.when(span["kind"] == "ip", parts).when(span["kind"] == "card", number.between(13, 19) & luhn)
            .when(span["kind"] == "phone", number.between(9, 15)).otherwise(True))


def identifier_spans(documents: DataFrame) -> DataFrame:
    """Well-formed identifiers and candidates of every whole text, one row per row.

    Returns ``doc_id, text_key`` (a hash of the text), ``base`` and ``candidates``, two arrays of spans.
    """
    text = F.col("_text")
    nothing = F.array().cast(f"array<{SPAN}>")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.withColumn("_number", text.rlike("[0-9]"))
    signs = {"email": F.contains(text, F.lit("@")), "phone": F.col("_number") & F.contains(text, F.lit("+"))}
    every = F.concat(*(F.when(signs.get(kind, F.col("_number")), _found(text, kind, form)).otherwise(nothing)
                       for kind, form in FORMS.items()))
    others = F.when(F.col("_number"), _found(text, CONTEXTUAL, CANDIDATE)).otherwise(nothing)
    found = rows.select("doc_id", F.xxhash64("_text").alias("text_key"), F.filter(every, _valid).alias("base"), others.alias("others"))
    likely = lambda x: (F.length(x["value"]) >= CANDIDATE_CHARACTERS) & (F.length(_digits(x["value"])) >= CANDIDATE_DIGITS)
    apart = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    return found.select("doc_id", "text_key", "base", F.filter("others", lambda x: likely(x) & apart(x)).alias("candidates"))


def _patterns(span: str) -> Column:
    """The last two words before an identifier, and the last one; none where nothing stands before it."""
    both = F.regexp_replace(F.col(f"{span}.pattern"), r"\s+", " ")
    return F.explode(F.array_distinct(F.filter(F.array(both, F.regexp_extract(both, r"\S+$", 0)), lambda p: p != "")))


def occurrences(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each ``pattern`` of one or two words stands in the texts, whatever follows: ``pattern, total``."""
    words = F.filter(F.split(F.lower("text"), r"\s+"), lambda w: w != "")
    pairs = F.arrays_zip(F.concat(F.array(F.lit("")), "_words").alias("before"), F.col("_words").alias("word"))
    stands = documents.select(words.alias("_words")).select(F.explode(pairs).alias("_at")).select("_at.*").where("word is not null")
    ends = patterns.select("pattern", F.regexp_extract("pattern", r"\S+$", 0).alias("_end"))
    ends = F.broadcast(ends) if patterns.count() <= SENT_PATTERNS else ends
    held = (F.col("pattern") == F.col("word")) | (F.col("pattern") == F.concat("before", F.lit(" "), "word"))
    return stands.join(ends, (F.col("word") == F.col("_end")) & held).groupBy("pattern").agg(F.count(F.lit(1)).alias("total"))


def trusted_patterns(documents: DataFrame, spans: DataFrame, min_score: float = 0.8, min_values: int = 3,
                     min_share: float = 0.5) -> DataFrame:
    """Patterns that vouch for what follows them: ``pattern``.

    A pattern needs ``min_values`` different values, must stand before one in ``min_share`` of all the places where
    it occurs, and needs a score of ``min_score``. Each round takes in the values of the patterns scored
    so far, until a round trusts no further pattern.
    """
    edge = lambda column, seed: spans.select(F.explode(column).alias("s")).select(
        _patterns("s").alias("pattern"), F.col("s.value").alias("value")).groupBy("pattern", "value").agg(
        F.lit(seed).alias("seed"), F.count(F.lit(1)).alias("times"))
    every = edge("base", 1.0).unionByName(edge("candidates", 0.0)).groupBy("pattern", "value").agg(
        F.max("seed").alias("seed"), F.sum("times").alias("times")).checkpoint()
    seen = every.groupBy("pattern").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_values).checkpoint()
    # A pattern that is glued to its values is no word by itself and has no other occurrences.
    telling = seen.join(occurrences(documents, seen.select("pattern")), "pattern", "left").where(
        F.col("times") >= min_share * F.coalesce("total", F.lit(0))).select("pattern")
    edges = every.join(telling, "pattern", "left_semi").drop("times").checkpoint()
    values, trusted = edges.groupBy("value").agg(F.max("seed").alias("score")), -1
    while True:
        patterns = edges.join(values, "value").groupBy("pattern").agg(F.avg("score").alias("worth")).checkpoint()
        best = patterns.where(F.col("worth") >= min_score).select("pattern")
        before, trusted = trusted, best.count()
        if trusted == before:
            return best
        # Several patterns vouch for a value independently of each other.
        values = edges.join(patterns, "pattern").groupBy("value").agg(F.greatest(
            F.max("seed"), 1 - F.exp(F.sum(F.log(F.greatest(F.lit(1e-9), 1 - F.col("worth")))))).alias("score"))


def personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text, one row per row.

    Returns ``doc_id, text_key, base, found``: well-formed identifiers, and those known by their
    context. A null text counts as empty. Rows with the same id and text get the same spans.
    """
    spans = identifier_spans(documents).checkpoint()
    hits = (
        spans.select("doc_id", "text_key", F.explode("candidates").alias("s"))
        .select("*", _patterns("s").alias("pattern")).join(trusted_patterns(documents, spans), "pattern", "left_semi")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.sort_array(F.collect_set("s")).alias("found"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return spans.join(hits, same, "left").select(
        "doc_id", "text_key", "base", F.coalesce("found", F.array().cast(f"array<{SPAN}>")).alias("found"))


def redact(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents``, each identifier in ``text`` replaced by its kind in brackets.

    Overlapping identifiers become one mark, named by the first. A column ``n_chars`` is set to the new length.
    """
    spans = personal_data(documents).where((F.size("base") > 0) | (F.size("found") > 0)).groupBy("doc_id", "text_key").agg(
        F.first(F.concat("base", "found")).alias("_spans")).select(F.col("doc_id").alias("_id"), "text_key", "_spans")
    ordered = F.array_sort("_spans", lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), b["end"] - a["end"]))

    def step(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        gap = F.substring(F.col("_row.text"), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(apart, F.array_append(
            done["parts"], F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]")))).otherwise(done["parts"]).alias("parts"))

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col("_row.text"), done["at"] + 1, F.length("_row.text")))
    clean = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), step, rest)
    rows = documents.select(F.struct(*documents.columns).alias("_row"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("_row.text") == F.col("text_key"))
    out = rows.join(spans, same, "left").select("_row", F.when(F.col("_spans").isNull(), F.col("_row.text")).otherwise(clean).alias("_clean"))
    changed = {"text": F.col("_clean"), "n_chars": F.length("_clean").cast("long")}
    return out.select(*(changed[c].alias(c) if c == "text" or c == "n_chars" and c in documents.columns else F.col("_row")[c].alias(c)
                        for c in documents.columns))
