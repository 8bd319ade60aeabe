"""Secrets in texts: known key formats and strings of high entropy.

Known formats are regular expressions. Beyond them, every long unbroken
string is a candidate: a window slides over it, keeping the count of each
character and, from the counts that change, the window's Shannon entropy. A
candidate whose most random window reaches the threshold of its character
class is reported, unless the allow-list knows it. Names and paths may be
joined to a key by = and /, so the pieces between these are measured too. All
of it is DataFrame expressions on one pass over the table, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind: (pattern, group whose length counts, least length).
FORMATS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Unbroken strings that may be keys.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Characters in the sliding window.
WINDOW = 20
#: Character class: (what the whole string must match, least entropy in bits a character). The first that matches
#: counts. Every string with a digit and a letter is in one; "joined" is for paths, whose names look random together.
CLASSES = {
    "hex": (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 2.9),
    "lower": (r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z+_-]+$", 3.5),
    "upper": (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z+_-]+$", 3.5),
    "mixed": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+$", 3.7),
    "joined": (r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]+$", 4.1),
}
#: Candidates that are not secrets: UUIDs, dates in names, placeholders, alphabets.
ALLOWED = (r"(?i)^[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}$|(19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"
           r"|example|placeholder|x{6,}|0123456789|abcdefgh")


def _spans(text: Column, found: Column, between: Column, kind: str) -> Column:
    """Matches with their offsets, from the matches and the pieces of text between them."""
    start = F.aggregate(
        F.sequence(F.lit(1), F.size(found)),
        F.struct(F.lit(0).alias("at"), F.expr(
            "cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)").alias("spans")),
        lambda acc, i: F.struct(
            (acc["at"] + F.length(F.element_at(between, i)) + F.length(F.element_at(found, i))).alias("at"),
            F.concat(acc["spans"], F.array(F.struct(
                F.lit(kind).alias("kind"),
                (acc["at"] + F.length(F.element_at(between, i))).alias("start"),
                (acc["at"] + F.length(F.element_at(between, i)) + F.length(F.element_at(found, i))).alias("end"),
                F.element_at(found, i).alias("value")))).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(F.size(found) > 0, start)


def _long_enough(pattern: str, group: int, least: int):
    """A test whether the group of a match that has to be long is so."""
    return lambda span: F.length(F.regexp_extract(span["value"], pattern, group)) >= least


def _weight(count: Column) -> Column:
    """count * log2(count), 0 for 0."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def _largest_entropy(value: Column, window: int) -> Column:
    """The largest Shannon entropy of any ``window`` neighbouring characters, in bits a character.

    One step along the string takes a character out of the counts and puts
    one in, so only two terms of the sum change.
    """
    first = F.transform(F.sequence(F.lit(0), F.lit(127)),
                        lambda code: F.length(F.substring(value, 1, window))
                        - F.length(F.replace(F.substring(value, 1, window), F.char(code), F.lit(""))))
    total = F.aggregate(first, F.lit(0.0), lambda acc, count: acc + _weight(count))

    def step(acc: Column, i: Column) -> Column:
        gone, new = F.ascii(value.substr(i, F.lit(1))), F.ascii(value.substr(i + window, F.lit(1)))
        less, more = F.get(acc["counts"], gone), F.get(acc["counts"], new)
        total = F.when(gone == new, acc["total"]).otherwise(
            acc["total"] - _weight(less) + _weight(less - 1) - _weight(more) + _weight(more + 1))
        counts = F.transform(acc["counts"], lambda count, code: count
                             - (code == gone).cast("int") + (code == new).cast("int"))
        return F.struct(counts.alias("counts"), total.alias("total"), F.least(acc["least"], total).alias("least"))

    least = F.aggregate(F.sequence(F.lit(1), F.length(value) - window + 1),
                        F.struct(first.alias("counts"), total.alias("total"), total.alias("least")),
                        lambda acc, i: F.when(i > F.length(value) - window, acc).otherwise(step(acc, i)),
                        lambda acc: acc["least"])
    return F.log2(F.lit(float(window))) - least / window


def _measured(value: Column, window: int, allowed: str) -> Column:
    """The strings of a candidate to measure: all of it, as keys may hold = and /, and each piece between these.

    Pieces on the allow-list are left out of both.
    """
    bare = lambda piece: F.regexp_replace(piece, "[=/]", "")
    pieces = F.filter(F.split(value, "(?<=[=/])", -1), lambda piece: ~F.rlike(bare(piece), F.lit(allowed)))
    whole = F.when(F.rlike(value, F.lit(allowed)), F.lit("")).otherwise(F.array_join(pieces, ""))
    return F.filter(F.array_distinct(F.concat(F.array(whole), F.transform(pieces, bare))), lambda s: F.length(s) >= window)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                 classes: dict[str, tuple[str, float]] = CLASSES, allowed: str = ALLOWED) -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (kind, start, end, value).

    Offsets count characters, the end is exclusive. Spans come by kind
    (assign, access, hex, entropy), then by start. An entropy span is given
    only where no span of a known format lies over it. A null or empty text
    has no secrets; repeated rows are kept; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    patterns = {kind: pattern for kind, (pattern, _, _) in FORMATS.items()} | {"entropy": CANDIDATE}
    parts = []
    for kind, pattern in patterns.items():
        hit = F.rlike(F.col("text"), F.lit(pattern))
        parts += [F.when(hit, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias(f"{kind}_found"),
                  F.when(hit, F.split("text", pattern, -1)).alias(f"{kind}_between")]
    out = out.select("id", *parts)
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")
    out = out.select("id", *[F.coalesce(_spans(F.col("text"), F.col(f"{kind}_found"), F.col(f"{kind}_between"), kind),
                                        none).alias(kind) for kind in patterns])
    out = out.withColumns({kind: F.filter(kind, _long_enough(*FORMATS[kind])) for kind in FORMATS})
    known = F.concat(*FORMATS)
    random = F.filter("entropy", lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
                      & F.exists(_measured(s["value"], window, allowed), lambda value: F.coalesce(
                          *[F.when(F.rlike(value, F.lit(pattern)), _largest_entropy(value, window) >= bits)
                            for pattern, bits in classes.values()], F.lit(False))))
    return out.select(F.col("id").alias(id_col), F.concat(*FORMATS, random).alias("secrets"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: secrets of each known format, a digest of their places, and all spans as text."""
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    order = F.create_map(*[F.lit(x) for i, k in enumerate([*FORMATS, "entropy"]) for x in (k, i)])
    by_start = F.array_sort(F.transform("secrets", lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = find_secrets(docs).select("doc_id", by_start.alias("spans"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(places(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"))
