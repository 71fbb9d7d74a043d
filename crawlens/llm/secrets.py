"""Secret scan: credentials of known shape, and weak candidates linked by their complements.

An assignment such as ``password=...``, an access identifier and a long
hexadecimal string are reported as they are.  A long opaque token may be
anything, so it is only reported when an access identifier or an endpoint (a
web address or a host with a port) overlaps its scope, the characters around it
in which the parts of one credential usually stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
# A weak candidate mixes upper case, lower case and digits among its own characters.
OPAQUE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
          r"[A-Za-z0-9+/_-]{20,}")
# A host name begins where no other one can go on, and is never read twice: long dotted or hyphenated strings stay cheap.
ENDPOINT = (r"(?:https?|postgres|mysql|redis|amqp|mongodb|s3)://[^\s\"'<>]+|"
            r"(?<![a-z0-9.-])[a-z0-9-]++(?:\.[a-z0-9-]++)++:[0-9]{2,5}\b")
KINDS = ["assign", "access", "hex", "linked"]
SCOPE = 200  # characters on either side of a weak candidate
SPANS = "array<struct<start:int,kind:int,end:int>>"
MASK = "[secret]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def running_sum(values: Column) -> Column:
    """For each element of an array, the sum of those before it.

    Sums of blocks keep this near linear for arrays of any length.
    """
    block = 256
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    number = lambda i: F.floor(i / block).cast("int")

    def sums(all_values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), number(F.size(all_values))),
                             lambda b: total(F.slice(all_values, b * block + 1, block)))
        starts = let(blocks, lambda whole: F.transform(whole, lambda _, b: total(F.slice(whole, F.lit(1), b))))
        return let(starts, lambda before: F.transform(all_values, lambda _, i: F.get(before, number(i)) + total(
            F.slice(all_values, number(i) * block + 1, i % block))))
    return let(values, sums)


def matches(text: Column, pattern: str, kind: int, least: int, group: int = 0) -> Column:
    """Spans of the leftmost matches whose ``group`` has ``least`` characters or more."""
    sizes = lambda parts: F.transform(parts, F.length)
    found = sizes(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    measured = sizes(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))) if group else found
    # A match begins after all gaps up to it and all matches before it.
    rows = F.arrays_zip(sizes(F.split(text, pattern)).alias("gap"), found.alias("hit"), measured.alias("part"))

    def spans(all_rows: Column) -> Column:
        before = running_sum(F.transform(all_rows, lambda x: x["gap"] + F.coalesce(x["hit"], F.lit(0))))
        placed = F.zip_with(all_rows, before, lambda x, at: F.struct(
            (at + x["gap"]).alias("start"), F.lit(kind).alias("kind"), (at + x["gap"] + x["hit"]).alias("end"), x["part"].alias("part")))
        return F.transform(F.filter(placed, lambda x: x["part"] >= least), lambda x: F.struct(
            x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return F.when(F.regexp_like(text, F.lit(pattern)), let(rows, spans)).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with an array of (start, kind, end) by start, then kind; ``kind`` is a position in ``KINDS``.

    Positions count characters of the whole text, ends are exclusive.  A null
    or empty text has no secrets.  ``name`` replaces a column of that name.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    parts = docs.drop(name).withColumns({
        "_assign": matches(whole, ASSIGN, 0, 8, group=2), "_access": matches(whole, ACCESS, 1, 16),
        "_hex": F.when(F.regexp_like(whole, F.lit("[0-9a-f]{32}")), matches(whole, HEX, 2, 32)).otherwise(F.array().cast(SPANS)),
        "_opaque": matches(whole, OPAQUE, 3, 20), "_endpoint": matches(whole, ENDPOINT, 3, 1)})
    overlap = lambda a, b, reach: (a["start"] < b["end"] + reach) & (b["start"] < a["end"] + reach)
    plain = F.concat("_assign", "_access", "_hex")
    linked = F.filter("_opaque", lambda weak: F.exists(
        F.concat("_access", "_endpoint"), lambda part: overlap(weak, part, SCOPE) & ~overlap(weak, part, 0))
        & ~F.exists(plain, lambda strong: overlap(weak, strong, 0)))
    return (parts.withColumn(name, F.array_sort(F.concat(plain, linked)))
            .drop("_assign", "_access", "_hex", "_opaque", "_endpoint"))


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; other texts stay as they are."""
    columns = docs.columns
    work = find_secrets(docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs[text].alias("_text")),
                        "_text", "_secrets")

    def step(done: Column, span: Column) -> Column:
        inside = span["start"] < done["at"]
        gap = F.substring(F.col("_text"), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(inside, done["text"]).otherwise(F.concat(done["text"], gap, F.lit(MASK))).alias("text"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate("_secrets", start, step, lambda done: F.concat(
        done["text"], F.substring(F.col("_text"), done["at"] + 1, F.length("_text"))))
    cleaned = F.when(F.size("_secrets") > 0, masked).otherwise(F.col("_text"))
    return work.select(*[cleaned.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in columns])
