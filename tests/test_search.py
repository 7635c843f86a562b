"""The text index of stored documents, against a plain scan of their texts. The short texts are made up."""

import collections

import pytest

from writflow.plans import search


def plain_text(content):
    """UTF-8 if the bytes are valid, else GBK if they consist of its bytes and pairs."""
    if content is None or content.startswith((b"%PDF-", b"PK\x03\x04")):
        return ""
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        out, i = [], 0
        while i < len(content):
            if content[i] < 0x80:
                out.append(chr(content[i]))
                i += 1
            elif 0x81 <= content[i] <= 0xFE and i + 1 < len(content) and 0x40 <= content[i + 1] <= 0xFE and content[i + 1] != 0x7F:
                out.append(content[i : i + 2].decode("gbk", "replace")[0])
                i += 2
            else:
                return ""
        return "".join(out)


def scan(store):
    documents, occurrences = collections.Counter(), collections.Counter()
    for content in store.values():
        text = plain_text(content)
        own = collections.Counter(a + b for a, b in zip(text, text[1:]) if "一" <= min(a, b) and max(a, b) <= "龥")
        documents.update(own.keys())
        occurrences.update(own)
    return {(t, n, occurrences[t]) for t, n in documents.items()}


def test_index_and_phrases_equal_a_scan(spark, odd, tmp_path):
    stored = spark.read.parquet(f"{odd}/document_store.parquet")
    store = {r.locator: None if r.content is None else bytes(r.content) for r in stored.collect()}
    path = str(tmp_path / "index")
    assert {tuple(r) for r in search.search_index(spark, odd, path).collect()} == scan(store)
    index, texts = spark.read.parquet(path), {name: plain_text(c) for name, c in store.items()}
    sample = next(run for text in texts.values() for run in search.re.findall(search.HAN, text) if len(run) >= 5)
    for phrase in (sample[:2], sample[:5]):
        assert {r.locator for r in search.find_phrase(index, stored, phrase).collect()} == {n for n, t in texts.items() if phrase in t} != set()


def test_each_text_is_read_once(spark, odd, tmp_path):
    log, stored = str(tmp_path / "rows"), spark.read.parquet(f"{odd}/document_store.parquet")

    def logged(batches):
        for batch in batches:
            with open(log, "a") as fh:
                fh.write(f"{batch.num_rows}\n")
            yield batch

    search.write_index(stored.mapInArrow(logged, stored.schema), str(tmp_path / "index"))
    with open(log) as fh:
        assert sum(map(int, fh)) == stored.count()


def test_either_encoding_gives_the_same_terms(spark, tmp_path):
    text = "人人人 判决书\n判，决 abc"
    rows = [("u", text.encode()), ("g", text.encode("gbk")), ("bad", text.encode("gbk") + b"\xff"), ("none", None), ("empty", b""), ("pdf", b"%PDF-" + text.encode())]
    df = spark.createDataFrame(rows, "locator string, content binary")
    df.write.parquet(str(tmp_path / "document_store.parquet"))
    path = str(tmp_path / "index")
    assert {tuple(r) for r in search.search_index(spark, str(tmp_path), path).collect()} == {("人人", 2, 4), ("判决", 2, 2), ("决书", 2, 2)}
    found = search.find_phrase(spark.read.parquet(path), df, "人人人")
    assert {r.locator for r in found.collect()} == {"u", "g"}
    # Both terms occur, but not next to each other.
    assert search.find_phrase(spark.read.parquet(path), df, "人人判决"[:3]).count() == 0
    with pytest.raises(ValueError):
        search.find_phrase(spark.read.parquet(path), df, "书")
