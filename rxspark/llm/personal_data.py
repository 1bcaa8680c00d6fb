"""Personal data in texts: known formats, and further identifiers found by their context.

E-mail and IP addresses, card and phone numbers have a known format. They also show how
texts introduce such data: words like "phone" or "card:" that mostly stand before a known
kind of identifier form patterns, and what else stands after a reliable pattern is likely
of that kind. Newly found identifiers make further patterns reliable in turn.

Everything runs as DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxspark.sources.store import materialize

#: Known kinds in the order in which their spans are listed. Runs of characters are matched
#: without backtracking, and no match starts inside a run that has failed, so long texts take linear time.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Anything that could be an identifier: at least five letters, digits and joining signs with a digit among them.
#: Signs only join what stands on both sides, so a full stop or dash after an identifier is no part of it.
IDENTIFIER = (r"(?<![A-Za-z0-9@+._-])(?=[A-Za-z@_-]*+[0-9])(?=[A-Za-z0-9][A-Za-z0-9@._-]{3}[@._-]*+[A-Za-z0-9])"
              r"[A-Za-z0-9]++(?:[@._-]++[A-Za-z0-9]++)*+")
_LEAD = 48
_ALNUM = r"\p{L}\p{M}\p{N}"
#: A word, or several that signs join as they join the parts of an identifier. A slash before it
#: belongs to it, so that closing tags differ from opening ones.
_WORD = rf"/?+[{_ALNUM}]++(?:[@._-]++[{_ALNUM}]++)*+"
#: A word with all that follows it up to the next one.
_LED = rf"{_WORD}(?:[^{_ALNUM}/]++|/++(?![{_ALNUM}]))*+"


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$")
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _starts(found: Column, gaps: Column, block: int = 256) -> Column:
    """Where each of the matches `found` starts; `gaps` are the stretches of text before them.

    Appending to an array copies it, so starts are gathered in short blocks, whatever the number of matches.
    """
    def through(i: Column, a: Column) -> Column:
        start = a["at"] + F.length(F.element_at(gaps, i))
        return F.struct((start + F.length(F.element_at(found, i))).alias("at"), F.array_append(a["starts"], start).alias("starts"))

    def one_block(a: Column, first: Column) -> Column:
        inside = F.aggregate(
            F.sequence(first, F.least(first + block - 1, F.size(found))),
            F.struct(a["at"].alias("at"), F.array().cast("array<int>").alias("starts")), lambda b, i: through(i, b))
        return F.transform(F.array(inside), lambda b: F.struct(
            b["at"].alias("at"), F.array_append(a["blocks"], b["starts"]).alias("blocks")))[0]

    return F.flatten(F.aggregate(
        F.sequence(F.lit(1), F.size(found), F.lit(block)),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("blocks")), one_block)["blocks"])


def _spans(kind: str, found: Column, gaps: Column) -> Column:
    """`(kind, start, end, value, lead)` of the matches `found`, which lie between the `gaps` of the text."""
    starts = F.when(F.size(found) > 0, _starts(found, gaps))
    spans = F.transform(F.arrays_zip(found.alias("value"), starts.alias("start"), gaps.alias("gap")), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), (s["start"] + F.length(s["value"])).alias("end"),
        s["value"].alias("value"), F.substring(s["gap"], -_LEAD, _LEAD).alias("lead")))
    held = F.filter(spans, lambda s: s["value"].isNotNull() & _valid(kind, s["value"]))
    return F.when(F.size(found) > 0, held).otherwise(F.array().cast(
        "array<struct<kind:string,start:int,end:int,value:string,lead:string>>"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _plain(words: Column) -> Column:
    """Words with what follows them, in lower case, without white space and signs that begin the next word."""
    return F.lower(F.regexp_replace(words, r"[\s\p{Z}]+|[/@+%._-]+\z", ""))


def _pattern(lead: Column, value: Column) -> Column:
    """The word before an identifier with all punctuation, quotes and brackets between them; null without one."""
    before = F.concat(lead, F.regexp_extract(value, rf"^[^{_ALNUM}]*+", 0))
    word = F.regexp_extract(before, rf"{_WORD}[@._-]*+[^{_ALNUM}@._-][^{_ALNUM}]*+\z", 0)
    return F.when(word.rlike(r"\p{L}"), _plain(word))


def find_personal_data(docs: DataFrame, support: int = 3, confidence: float = 0.5,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: counts per known kind and all spans of personal data.

    Columns: `doc_id`, `n_email`, `n_ip`, `n_card`, `n_phone`, `n_context`, `base_sha256` (of the
    spans of known kinds) and `spans`, `kind:start:end` in code points, end exclusive,
    by kind and start. Spans found by context have the kind `like_email`, `like_phone` and so on and
    come last. Null and empty texts have no spans; repeated rows give equal results.

    A pattern counts as reliable for a kind when identifiers of that kind with at least
    `support` different values follow it, and they follow at least a share `confidence` of all
    its occurrences in the corpus. Other identifiers after reliable patterns join their kind,
    wherever they occur, which can make further patterns reliable; this goes on until nothing changes.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    formats = {**FORMATS, "other": IDENTIFIER}
    sought = {k: F.regexp_extract_all("text", F.lit(f), F.lit(0)) for k, f in formats.items()}
    cut = {k: F.when(F.size(k) > 0, F.split("text", f, -1)) for k, f in formats.items()}
    found = rows.select("doc_id", "text", *(e.alias(k) for k, e in sought.items())).select(
        "*", *(e.alias(f"{k}_gaps") for k, e in cut.items()))
    spans = materialize(found.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        *(_spans(k, F.col(k), F.col(f"{k}_gaps")).alias(k) for k in formats)))
    base = F.concat(*FORMATS)
    extra = _by_context(rows, spans, support, confidence)
    return spans.join(extra, "row", "left").select(
        "doc_id", *(F.size(k).cast("bigint").alias(f"n_{k}") for k in FORMATS),
        F.coalesce(F.size("extra"), F.lit(0)).cast("bigint").alias("n_context"),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        F.concat_ws(",", *(F.when(F.size(s) > 0, _listed(s)) for s in (base, F.col("extra")))).alias("spans"))


def _by_context(rows: DataFrame, spans: DataFrame, support: int, confidence: float) -> DataFrame:
    """`(row, extra)`: spans of identifiers without a known format that reliable patterns point to."""
    every = spans.select("row", F.explode(F.concat(*FORMATS, "other")).alias("s")).select("row", "s.*")
    known_format = F.col("kind") != "other"
    up, down = (Window.partitionBy("row").orderBy(o).rangeBetween(Window.unboundedPreceding, 0)
                for o in (F.asc("start"), F.desc("start")))
    # Of the spans of known formats, the furthest that starts no later and the nearest that starts no earlier.
    until = F.coalesce(F.max(F.when(known_format, F.col("end"))).over(up), F.lit(0))
    since = F.coalesce(F.min(F.when(known_format, F.col("start"))).over(down), F.col("end"))
    clear = every.withColumn("clear", (until <= F.col("start")) & (since >= F.col("end")))
    seen = materialize(clear.where(known_format | F.col("clear")).select(
        "row", "kind", "start", "end", F.lower("value").alias("value"), _pattern(F.col("lead"), F.col("value")).alias("pattern")))
    led = seen.where("pattern is not null")
    # Only words that precede several known values can become reliable, so only their counts are kept.
    hopeful = led.groupBy("pattern").agg(F.countDistinct("value").alias("values")).where(F.col("values") >= support)
    words = rows.select(F.explode(F.regexp_extract_all("text", F.lit(_LED), F.lit(0))).alias("word"))
    counted = words.groupBy("word").agg(F.count("*").alias("total")).groupBy(_plain(F.col("word")).alias("pattern")).agg(
        F.sum("total").alias("total"))
    totals = materialize(counted.join(hopeful.select("pattern"), "pattern", "left_semi"))
    known = led.where("kind <> 'other'").select("value", "kind").distinct()
    values = led.where("kind = 'other'").select("value", "pattern").distinct()
    before, state = None, ()
    # Values are never given up and their kinds only move towards the first in the alphabet, so this ends.
    while state != before:
        following = led.select("value", "pattern").join(known, "value").groupBy("pattern", "kind").agg(
            F.count("*").alias("hits"), F.countDistinct("value").alias("values"))
        reliable = following.where(F.col("values") >= support).join(totals, "pattern").where(
            F.col("hits") >= confidence * F.col("total")).groupBy("pattern").agg(
            F.max_by("kind", F.struct("hits", "kind")).alias("kind"))
        fresh = values.join(reliable, "pattern").groupBy("value").agg(F.min("kind").alias("kind"))
        known = materialize(known.union(fresh).groupBy("value").agg(F.min("kind").alias("kind")))
        before, state = state, known.agg(F.count("*"), F.sum(F.xxhash64("value", "kind").cast("decimal(38,0)"))).first()
    return seen.where("kind = 'other'").drop("kind").join(known, "value").groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct(F.concat(F.lit("like_"), "kind").alias("kind"), "start", "end"))).alias("extra"))
