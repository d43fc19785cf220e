"""Byte-pair tokens and token alignment against the tokenizer libraries, on small invented texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortflow.llm import byte_pairs, pieces, token_links


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of awkward characters, repeated ones, and odd rows."""
    rnd = random.Random(3)
    some = [*" \n\t\x85\xa0   \x1c'sdreltvm!?.,019aéñ漢字\U0001f642​Åß_-{}<|>▁", "<|endoftext|>", "'ll", "\r\n",
            " the", "tion", " 12345"]
    out = ["".join(rnd.choices(some, k=rnd.randint(0, 60))) for _ in range(300)]
    out += ["".join(map(chr, rnd.choices(range(0x3000), k=40))) for _ in range(50)]
    return out + [None, "", " ", "x" * 30000, "漢" * 9000, " \n" * 5000, "two words", "two words"]


def test_byte_pairs_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER)
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string").repartition(4)
    encoded = byte_pairs.encode(docs, path)
    found = {r["doc_id"]: r for r in byte_pairs.decode(encoded, path).collect()}
    digests = {r["doc_id"]: r for r in byte_pairs.decode(encoded, path, digests=True).collect()}
    plain = {r["doc_id"]: r["token_ids"] for r in byte_pairs.encode(docs, path, specials=False).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        if text is None:
            assert found[i]["token_ids"] is found[i]["decoded"] is digests[i]["ids_sha256"] is None
            continue
        library.encode_special_tokens = False
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i]["token_ids"] == ids and found[i]["decoded"] == decoded
        assert digests[i]["ids_sha256"] == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[i]["decoded_sha256"] == sha256(decoded.encode()).hexdigest()
        library.encode_special_tokens = True
        assert plain[i] == library.encode(text, add_special_tokens=False).ids
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0), path), path).count() == 0


def aligned_by_hand(library, model, table_a, table_b, text):
    """Groups and linked id pairs of a text, from the ends of all tokens."""
    whole = (" " + text).encode()
    a = library.encode(" " + text, add_special_tokens=False).ids if text else []
    b = model.encode(text) if text else []
    if b"".join(table_a[i] for i in a) != whole or b"".join(table_b[i] for i in b) != whole:
        return [], [], [], []
    spans = []
    for ids, table in ((a, table_a), (b, table_b)):
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
    shared = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = [tuple([i for s, e, i in side if x <= s and e <= y] for side in spans) for x, y in zip([0, *shared], shared)]
    links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
    return a, b, groups, links


@pytest.mark.parametrize("frequent", [1 << 18, 50])
def test_alignment_equals_comparing_all_tokens(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(token_links, "FREQUENT", frequent)
    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (byte_pairs.TOKENIZER, pieces.MODEL))
    library, model = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    library.encode_special_tokens = True
    table_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in enumerate(map(model.id_to_piece, range(model.vocab_size())))]
    texts = [t if t is None or len(t) < 9000 else t[:300] for t in texts] + ["a <s> b</s>", "a\n\n b\n c ", "\n", "\ta"]
    by_hand = [aligned_by_hand(library, model, byte_pairs.byte_texts(byte_file), table_b, t or "") for t in texts]
    count = Counter(pair for *_, links in by_hand for pair in set(links))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(n, best.get(i, 0))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    found = {r["doc_id"]: r for r in token_links.token_links(docs.repartition(3), byte_file, piece_file).collect()}
    assert len(found) == len(texts) and sum(bool(a) for a, *_ in by_hand) > 100
    for i, (a, b, groups, links) in enumerate(by_hand):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert tuple(found[i])[1:] == (
            len(a), len(b), len(groups), len(links), sum(count[p] == best[p[0]] for p in links),
            sum(count[p] for p in links), sha256(text.encode()).hexdigest() if a else ""), texts[i]
    assert token_links.token_links(docs.limit(0), byte_file, piece_file).count() == 0
