"""Character references of article texts."""

import pyarrow as pa

from crawlens.operators import maintext


def test_character_references_are_resolved_in_small_parts():
    texts = ["a &amp; b", None, "", "&lt;p&gt; &#233;"] * 100
    batch = pa.RecordBatch.from_pydict({"page_id": list(map(str, range(400))), "text": texts})
    parts = list(maintext._unescape_batches("text")([batch]))
    assert max(p.num_rows for p in parts) <= maintext.TEXTS_AT_ONCE
    whole = pa.Table.from_batches(parts).to_pydict()
    assert whole == {"page_id": list(map(str, range(400))), "text": ["a & b", None, "", "<p> é"] * 100}
