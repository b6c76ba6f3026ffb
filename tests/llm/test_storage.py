"""Packing, archives and shuffled shards: exact round trips over small and odd rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from eventide.llm import packing, sharding, warc
from eventide.session import new_work_dir

TEXTS = [None, "", " \n", "One two, three.", "a b\x1cc É́tÉ ΑΣ ΣΑΣ 12,5kg it's", "tie", "tie",
         "<|endoftext|> x<|endoftext|>, <|ENDOFTEXT|>",
         "A.b!! …!! (it's), ?! \xa0x\u2028y e\u0301, İ. _. 5.", "word " * 3000, *(f"text {i} " * (7 * i % 400) for i in range(60))]


def test_word_ids_equal_the_plain_tokenizers(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Marks around words, and the control character that parts words inside the encoder; made up for the test.
    texts = ["Dog's (dog's) it's' \"Quoted\"*** end&&&", "a \x01 b", "x\x01y\x01", "\x01", "<|endoftext|>, b|> \u0130.", ""]
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)  # the cache turns over at every text
    encoder = packing.WordEncoder(path)
    for text in texts * 2:
        found = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
        assert found == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_ascii_words_skip_the_tokenizers_costly_steps():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Some PLAIN words, unheardofly antidisestablishing ones"
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.encode([","])
    encoder.tokenizer = None
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == expected


def test_packing_keeps_every_token_once_without_padding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, start int").repartition(3)
    rows = packing.pack_documents(docs, path, window=512).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for i, text in enumerate(TEXTS):
        found = [x for start, ids in sorted(pieces[i]) for x in ids]
        assert found == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 512 and end & (end - 1) == 0
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_archives_give_back_every_page(spark):
    big = "é" * 600
    pages = [(1, "http://a", big), (2, None, big), (3, "http://b\r\nX: y", "small"), (4, "u", "small"),
             (5, "u", None), (6, "u", ""), (None, "u", "x\r\n\r\ny"), (9, "u", big), (9, "u", big)]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, file int")
    folder = new_work_dir(spark, "archive-test")
    index = warc.write_archives(df.repartition(2), folder)
    rows = warc.read_records(index, folder).collect()
    expect = Counter()
    for page, _, html in pages:
        data = (html or "").encode()
        keeper = 9 if html == big and page != 9 else None
        expect[page, len(data), hashlib.sha1(data).hexdigest(), keeper, None if keeper else data] += 1
    assert expect == Counter((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to,
                              None if r.payload is None else bytes(r.payload)) for r in rows)
    one = warc.read_records(index.where("page_id = 4"), folder).collect()
    assert [bytes(r.payload) for r in one] == [b"small"]
    assert warc.read_records(index.limit(0), folder).count() == 0
    assert warc.write_archives(df.limit(0), new_work_dir(spark, "archive-test")).count() == 0


def test_shards_hold_all_rows_evenly_in_random_order(spark):
    rows = [(i % 500, None if i % 7 == 0 else "x" * (i % 90), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    dealt = sharding.shuffle_into_shards(df, 7, bucket_bytes=9000).collect()
    assert Counter(tuple(r["row"]) for r in dealt) == Counter(rows)
    slots = defaultdict(list)
    for r in dealt:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [r["row"].slot for r in sorted(dealt, key=lambda r: (r.slot, r.shard))]
    assert abs(np.corrcoef(order, np.arange(3000))[0, 1]) < 0.1
    assert sharding.shuffle_into_shards(df.limit(0), 7).count() == 0
