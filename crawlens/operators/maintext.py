"""Main article text of HTML pages, by shallow text features.

Follows the block-classification idea of boilerplate detection by shallow
text features (Kohlschuetter, Fankhauser and Nejdl, WSDM 2010): the page is
split into blocks at block-level tags, each block is described by its word
count and link density, a block is kept as content by thresholds on those
features and on its neighbours', and the largest run of content blocks is the
article.  Everything up to the final entity unescaping runs as built-in
expressions on one row per page.
"""

from __future__ import annotations

import html as html_lib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlens.session import ensure_python_package

# Elements removed with their content before blocks are formed.  Script and
# style go first: their text may contain markup such as "</p>".
_DROP_FIRST = [r"(?is)<script\b[^>]*>.*?(?:</script\s*>|$)",
               r"(?is)<style\b[^>]*>.*?(?:</style\s*>|$)"]
# The end tag of a head may be left out: the head then ends where the body or
# the first block begins.  Other elements go only if they are closed.
_DROP_THEN = [r"(?is)<head\b[^>]*>.*?(?:</head\s*>|(?=<(?:body|p|div|h[1-6]|article|section|header|main|ul|ol|table)\b))",
              r"(?s)<!--.*?(?:-->|$)",
              r"(?is)<nav\b[^>]*>.*?</nav\s*>",
              r"(?is)<footer\b[^>]*>.*?</footer\s*>",
              r"(?is)<aside\b[^>]*>.*?</aside\s*>"]
_BLOCK_TAGS = ("p|div|h[1-6]|article|section|header|main|li|ul|ol|dl|dt|dd|table|tr|td|th|"
               "blockquote|pre|form|br|hr|body|html|figure|figcaption")
_BLOCK_SPLIT = r"(?i)<\s*/?\s*(?:" + _BLOCK_TAGS + r")\b[^>]*>"
_ANCHOR_TEXT = r"(?is)<a\b[^>]*>(.*?)</a\s*>"
_TAG = r"(?s)<[^>]*>"


def _strip_tags(c: Column) -> Column:
    return F.trim(F.regexp_replace(F.regexp_replace(c, _TAG, " "), r"\s+", " "))


def _words(c: Column) -> Column:
    return F.regexp_count(c, F.lit(r"\S+"))


def cleaned_html(html: Column) -> Column:
    out = html
    for pattern in _DROP_FIRST + _DROP_THEN:
        out = F.regexp_replace(out, pattern, " ")
    return out


def blocks(html: Column) -> Column:
    """``array<struct<text, words, link_density>>`` of the page's blocks."""
    parts = F.split(cleaned_html(html), _BLOCK_SPLIT)

    def describe(b):
        text = _strip_tags(b)
        words = _words(text)
        linked = _words(_strip_tags(F.array_join(F.regexp_extract_all(b, F.lit(_ANCHOR_TEXT), F.lit(1)), " ")))
        return F.struct(text.alias("text"), words.alias("words"),
                        F.when(words > 0, linked / words).otherwise(F.lit(0.0)).alias("density"))

    described = F.transform(parts, describe)
    return F.filter(described, lambda b: b["words"] > 0)


def _content_flags(bl: Column) -> Column:
    """Per block: true when the shallow-feature rules call it content."""
    def flag(b, i):
        prev = F.get(bl, i - 1)
        nxt = F.get(bl, i + 1)
        prev_words = F.coalesce(prev["words"], F.lit(0))
        prev_density = F.coalesce(prev["density"], F.lit(0.0))
        next_words = F.coalesce(nxt["words"], F.lit(0))
        calm = (b["words"] > 16) | (next_words > 15) | (prev_words > 4)
        linky = (b["words"] > 40) | (next_words > 17)
        return (b["density"] <= F.lit(1.0 / 3.0)) & F.when(prev_density <= F.lit(5.0 / 9.0), calm).otherwise(linky)
    return F.transform(bl, flag)


def _best_run(bl: Column, flags: Column) -> Column:
    """Indexes [start, end] of the content run with the most words.

    A run continues across one non-content block; the first run wins a tie.
    """
    init = F.struct(F.lit(-10).alias("last"), F.lit(-1).alias("start"), F.lit(0).alias("words"),
                    F.lit(-1).alias("best_start"), F.lit(-1).alias("best_end"), F.lit(0).alias("best"))

    def step(acc, i):
        is_content = F.get(flags, i)
        w = F.get(bl, i)["words"]
        joined = (i - acc["last"]) <= 2
        start = F.when(joined, acc["start"]).otherwise(i)
        words = F.when(joined, acc["words"] + w).otherwise(w)
        better = words > acc["best"]
        after = F.struct(i.alias("last"), start.alias("start"), words.alias("words"),
                         F.when(better, start).otherwise(acc["best_start"]).alias("best_start"),
                         F.when(better, i).otherwise(acc["best_end"]).alias("best_end"),
                         F.when(better, words).otherwise(acc["best"]).alias("best"))
        return F.when(is_content, after).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(0), F.greatest(F.size(bl) - 1, F.lit(0))), init, step)


TEXTS_AT_ONCE = 64


def _unescape_batches(column: str):
    """Resolves character references a few texts at a time, so that a full batch is never held several times over."""
    def run(batches):
        for batch in batches:
            place = batch.schema.get_field_index(column)
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = [t if t is None else html_lib.unescape(t) for t in part.column(place).to_pylist()]
                columns = part.columns
                columns[place] = pa.array(texts, batch.schema.field(place).type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)
    return run


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a variable.

    Binding through a lambda keeps the optimizer from inlining an expensive
    array expression into every place that reads it.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _article(bl: Column, fl: Column, run: Column) -> Column:
    indexed = F.transform(bl, lambda b, i: F.struct(b["text"].alias("t"), i.alias("i")))
    picked = F.filter(indexed, lambda x: (x["i"] >= run["best_start"]) & (x["i"] <= run["best_end"])
                      & F.get(fl, x["i"]))
    return F.array_join(F.transform(picked, lambda x: x["t"]), "\n")


def article_text(html: Column) -> Column:
    """Article text of one page (before character references are resolved)."""
    return _let(blocks(html), lambda bl: _let(
        _content_flags(bl), lambda fl: _let(
            _best_run(bl, fl), lambda run: _article(bl, fl, run))))


def main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The page columns except ``html_col``, plus ``text``: the article text.

    Blocks are joined by newlines.  Pages without content blocks get an empty
    text; a null page gets null.  Character references are resolved in an
    Arrow-batched Python step that receives only the key columns and text.
    """
    ensure_python_package(pages.sparkSession)
    keep = [c for c in pages.columns if c != html_col]
    raw = pages.select(*keep, F.when(F.col(html_col).isNotNull(), article_text(F.col(html_col))).alias("text"))
    return raw.mapInArrow(_unescape_batches("text"), raw.schema)


def drop_failed(articles: DataFrame, observation=None) -> DataFrame:
    """Drops pages whose text could not be produced (null); empty text is kept.

    With a ``pyspark.sql.Observation``, the numbers of kept and dropped pages
    are recorded when the result is first computed.
    """
    if observation is not None:
        articles = articles.observe(observation,
                                    F.sum(F.when(F.col("text").isNull(), 1).otherwise(0)).alias("dropped"),
                                    F.sum(F.when(F.col("text").isNotNull(), 1).otherwise(0)).alias("kept"))
    return articles.where(F.col("text").isNotNull())
