"""Find personal data: by format, and by the words around it.

E-mail addresses, IP addresses, card and phone numbers have a format, and secrets are assigned to a word such as "token". Other identifiers (a customer
number, a phone number written another way) are known by their context. Those contexts are learned from the corpus: the words beside formatted finds are candidate patterns, patterns and
identifiers score each other in rounds, and patterns that nearly always stand beside personal data mark further identifiers.

All steps are DataFrame functions, and each text is handled whole. Patterns are a table like any other, so their number may grow with the corpus.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.functions.geometry import let
from thermogrid.llm.storage import stored
from thermogrid.operators.joins import broadcast_if_small

KINDS = ["email", "ip", "card", "phone", "secret"]
# The first ones are counted in reports.
COUNTED = 4
# A find starts where the character before could not be part of it, or where the last find ended: each run of characters is tried once.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # 16 to 19 digits and no more, single blanks or hyphens between them.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # The secret itself is what follows the sign; it has a digit.
    "secret": r"(?<![A-Za-z])(?i:token|secret|password|passwd|api[ _-]?key)\s{0,3}[:=]\s{0,3}[\"']?((?=[^\s\"'0-9]*+[0-9])[^\s\"']{8,}+)",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Anything else with four digits or more may be an identifier.
IDENTIFIER = r"(?<!\S)(?:[^\s0-9]*+[0-9]){4}\S*+"
# Any format or identifier, the earliest first, so that no part of a formatted find counts as another identifier.
ANYTHING = "|".join([FORMATS["secret"], *[FORMATS[kind] for kind in KINDS[:COUNTED]], IDENTIFIER])
# Characters on either side that the words around a find are taken from.
CONTEXT = 60

# A pattern needs so many different identifiers, and so many of its occurrences must stand beside personal data.
SUPPORT, CONFIDENCE, ROUNDS = 3, 0.5, 4
_MENTION = "struct<kind:int,start:int,end:int,value:string,part_before:boolean,part_after:boolean,before:string,after:string>"
# Finds whose places are added up at a time; the work for a text then follows its length.
BLOCK = 256


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    doubled = lambda i: F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + F.when(doubled(i) > 9, doubled(i) - 9).otherwise(doubled(i))) % 10 == 0


VALID = {
    "ip": lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": _luhn,
    "phone": lambda v: F.length(F.regexp_replace(v, "[^0-9]", "")).between(8, 15),
}


def _running_totals(sizes: Column) -> Column:
    """Sum of each entry of an array of numbers and all before it; blocks are added up first, so that no long array is copied for each entry."""
    empty = lambda kind: F.struct(F.lit(0).alias("total"), F.array().cast(kind).alias("ends"))

    def within(start: Column, all_sizes: Column) -> Column:
        return F.aggregate(F.slice(all_sizes, start, BLOCK), empty("array<int>"), lambda done, n: F.struct(
            (done["total"] + n).alias("total"), F.concat(done["ends"], F.array(done["total"] + n)).alias("ends")))

    def together(done: Column, block: Column) -> Column:
        moved = F.transform(block["ends"], lambda end: end + done["total"])
        return F.struct((done["total"] + block["total"]).alias("total"), F.concat(done["ends"], F.array(moved)).alias("ends"))

    blocks = let(sizes, lambda held: F.transform(F.sequence(F.lit(1), F.size(held), F.lit(BLOCK)), lambda start: within(start, held)))
    return F.flatten(F.aggregate(blocks, empty("array<array<int>>"), together, lambda done: done["ends"]))


def _finds(text: Column, kind: int, pattern: str, group: int = 0) -> Column:
    """Array of mentions; start and end count characters from 0. A `group` must end where its match ends.

    Places and the words around a find come from the text between the finds. `part_before` and `part_after` tell whether such a word is joined
    to the find, as in "tel:+1 555 0100"; signs that stand alone are passed over.
    """
    none = F.array().cast(f"array<{_MENTION}>")
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                     F.split(text, pattern, -1).alias("gap"))
    sizes = lambda f: F.transform(f["whole"], lambda w, i: F.length(w) + F.length(F.get(f["gap"], i)))

    def mention(f: Column, ends: Column, value: Column, i: Column) -> Column:
        end, whole = F.get(ends, i), F.get(f["whole"], i)
        lead = F.substring(whole, F.lit(1), F.length(whole) - F.length(value))
        last = F.when(i > 0, F.get(f["whole"], i - 1)).otherwise("")
        before = F.right(F.concat(last, F.get(f["gap"], i), lead), F.lit(CONTEXT))
        after = F.left(F.concat(F.get(f["gap"], i + 1), F.coalesce(F.get(f["whole"], i + 1), F.lit(""))), F.lit(CONTEXT))
        return let(F.struct(before.alias("before"), after.alias("after")), lambda near: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"),
            near["before"].rlike(r"[\p{L}\p{N}]\S*$").alias("part_before"), near["after"].rlike(r"^\S*[\p{L}\p{N}]").alias("part_after"),
            let(F.reverse(F.split(near["before"], r"\s+")), lambda words: _bare(F.coalesce(F.get(F.filter(words, _spoken), 0), F.lit("")))).alias("before"),
            _bare(F.coalesce(F.get(F.filter(F.split(near["after"], r"\s+"), _spoken), 0), F.lit(""))).alias("after")))

    placed = lambda f: let(_running_totals(sizes(f)), lambda ends: F.transform(f["value"], lambda value, i: mention(f, ends, value, i)))
    return let(found, lambda f: F.when(F.size(f["whole"]) == 0, none).otherwise(placed(f).cast(f"array<{_MENTION}>")))


def _valid(kind: str, value: Column) -> Column:
    return VALID[kind](value) if kind in VALID else F.lit(True)


def formatted(text: Column) -> Column:
    """Mentions of all formats, by kind, then place; null for a null text."""
    return F.concat(*[F.filter(_finds(text, i, FORMATS[kind], int(kind == "secret")), lambda m: _valid(kind, m["value"])) for i, kind in enumerate(KINDS)])


def _bare(word: Column) -> Column:
    return F.regexp_replace(F.lower(word), r"[^\p{L}\p{N}]+", "")


def _spoken(word: Column) -> Column:
    return word.rlike(r"[\p{L}\p{N}]")


def _other_identifier(value: Column) -> Column:
    """Whether a find of ANYTHING is one word with four digits that holds no valid personal data."""
    known = reduce(or_, [value.rlike(FORMATS[kind]) & _valid(kind, value) for kind in KINDS])
    return value.rlike(rf"^{IDENTIFIER}$") & ~known


def mentions(docs: DataFrame) -> DataFrame:
    """`docs` with `_base` (formatted mentions) and `_other` (further identifiers, kind -1), both with the words around them, and `_key`, equal
    for equal texts."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast(f"array<{_MENTION}>")
    # Most texts have no digit and no address at all.
    found = docs.withColumn("_base", F.when(text.rlike("[0-9@]"), formatted(text)).otherwise(none))
    found = found.withColumn("_other", F.when(text.rlike("[0-9]"), F.filter(_finds(text, -1, ANYTHING), lambda m: _other_identifier(m["value"]))).otherwise(none))
    return found.withColumn("_key", F.sha2(text, 256))


def learn_patterns(docs: DataFrame, found: DataFrame) -> DataFrame:
    """side, word, pattern_kind: personal data of this kind stands directly after (`before`) or before (`after`) the word.

    Learned from the mentions `found` in `docs`; every word with enough support is weighed.
    A pattern's score is the share of the word's occurrences in the corpus that stand beside identifiers, each weighted by its own score; an
    identifier's score is the chance that one of its patterns is right, and 1 for formatted ones.
    """
    seen = found.select(F.explode(F.concat("_base", "_other")).alias("m")).select("m.*")
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("word"), F.col(f"part_{side}").alias("part")) for side in ("before", "after")]))
    edges = seen.select("kind", "value", sides.alias("p")).select("kind", "value", "p.*").where("word != ''")
    edges = stored(edges.groupBy("side", "word", "kind", "value").agg(F.count("*").alias("n"), F.count_if("part").alias("parts")), "identifier-contexts")
    support = edges.where("kind >= 0").groupBy("side", "word", "kind").agg(F.count("*").alias("support")).where(F.col("support") >= SUPPORT)
    chosen = stored(support.select("side", "word", F.col("kind").alias("pattern_kind")), "context-candidates")
    if chosen.isEmpty():
        return chosen
    # Words are cut as in the contexts: at blanks, and where a mention begins or ends.
    words = docs.select(F.explode(F.split("text", r"\s+")).alias("word")).groupBy(_bare(F.col("word")).alias("word")).agg(F.count("*").alias("n"))
    totals = words.union(edges.where("parts > 0").select("word", "parts")).groupBy("word").agg(F.sum("n").alias("total"))
    patterns = stored(chosen.join(totals, "word").select("side", "word", "pattern_kind", "total"), "contexts")
    graph = stored(edges.join(broadcast_if_small(patterns), ["side", "word"]).where("kind = pattern_kind or kind < 0"), "context-graph")
    scores = None
    for _ in range(ROUNDS):
        trust = F.when(F.col("kind") >= 0, 1.0).otherwise(F.coalesce("trust", F.lit(0.0)))
        rated = graph.join(scores, ["value", "pattern_kind"], "left") if scores is not None else graph.withColumn("trust", F.lit(0.0))
        patterns = rated.groupBy("side", "word", "pattern_kind").agg((F.sum(F.col("n") * trust) / F.first("total")).alias("score"))
        patterns = stored(patterns.select("side", "word", "pattern_kind", F.least(F.lit(1.0), "score").alias("score")), "context-scores")
        doubt = F.exp(F.sum(F.log(F.greatest(F.lit(1e-9), 1 - F.col("score")))))
        scores = graph.where("kind < 0").join(broadcast_if_small(patterns), ["side", "word", "pattern_kind"]).groupBy("value", "pattern_kind").agg((1 - doubt).alias("trust"))
    return patterns.where(F.col("score") >= CONFIDENCE).groupBy("side", "word").agg(F.min("pattern_kind").alias("pattern_kind"))


def discovered(found: DataFrame, patterns: DataFrame) -> DataFrame:
    """`_key` and `_more`: the further identifiers of each text that stand beside a pattern, with its kind. The word before them decides first."""
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"m.{side}").alias("word")) for side in ("before", "after")]))
    beside = found.select("_key", F.explode("_other").alias("m")).select("_key", "m.start", "m.end", sides.alias("p")).select("_key", "start", "end", "p.*")
    kind = F.coalesce(F.min(F.when(F.col("side") == "before", F.col("pattern_kind"))), F.min("pattern_kind"))
    marked = beside.join(broadcast_if_small(patterns), ["side", "word"]).groupBy("_key", "start", "end").agg(kind.alias("kind"))
    return stored(marked.groupBy("_key").agg(F.collect_list(F.struct("kind", "start", "end")).alias("_more")), "discovered-identifiers")


def with_spans(found: DataFrame, more: DataFrame) -> DataFrame:
    """`found` (from `mentions`) with `_spans`: all personal data as kind, start and end, by kind, then place. `more` is from `discovered`."""
    base = F.transform("_base", lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    joined = found.join(broadcast_if_small(more), "_key", "left")
    return joined.withColumn("_spans", F.array_sort(F.concat(base, F.coalesce("_more", F.array().cast("array<struct<kind:int,start:int,end:int>>")))))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", F.get(names, m["kind"]), m["start"].cast("string"), m["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how many mentions of each format but secrets, a SHA-256 of their spans, and all spans as kind:start:end. A null text has none."""
    docs = docs.select("doc_id", "text")
    found = stored(mentions(docs).drop("text"), "identifiers")
    spans = with_spans(found, discovered(found, learn_patterns(docs, found)))
    kinds = F.transform("_base", lambda m: m["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:COUNTED])]
    return spans.select("doc_id", *counts, F.sha2(_written(F.filter("_base", lambda m: m["kind"] < COUNTED)), 256).alias("base_sha256"), _written(F.col("_spans")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with each span of personal data in `text` replaced by its kind, as in "[email]"; all other columns stay as they are."""
    texts = docs.select("doc_id", "text")
    found = stored(mentions(texts).drop("text"), "identifiers")
    more = discovered(found, learn_patterns(texts, found))
    held = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("_doc"), "text")
    names = F.array(*map(F.lit, KINDS))
    by_place = F.array_sort(F.transform("_spans", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"))))

    def masked(done: Column, m: Column) -> Column:
        free = m["start"] >= done["at"]
        out = F.when(free, F.concat(done["out"], F.substring("text", done["at"] + 1, m["start"] - done["at"]), F.lit("["), F.get(names, m["kind"]), F.lit("]"))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], m["end"]).alias("at"), out.alias("out"))

    text = F.aggregate(by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), masked,
                       lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text"))))
    spans = with_spans(mentions(held), more).withColumn("_masked", F.when(F.size("_spans") > 0, text).otherwise(F.col("text")))
    return spans.select("_doc.*", F.col("_masked").alias("text")).select(*docs.columns)
