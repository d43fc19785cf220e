"""Text operators against brute force, exact round trips and held-out labels, on small invented rows."""

from __future__ import annotations

import os
import random
import re
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece

from cohortflow.llm import (
    fingerprints, language, licences, near_copies, pieces, private_data, text_quality,
)

WORDS = ["".join(random.Random(k).choices("abcdefghij", k=5)) for k in range(400)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def shingles(text):
    w = words_of(text)
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def edited(words, changes, rnd):
    words = list(words)
    for _ in range(changes):
        words[rnd.randrange(len(words))] = rnd.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies with more and more changes, a line many share, and odd rows."""
    rnd = random.Random(5)
    base = [[rnd.choice(WORDS) for _ in range(n)] for n in (30, 80, 200, 80)]
    line = " ".join(WORDS[:12])
    out = [edited(b, k // 3, rnd) for b in base for k in range(30)]
    out += [line + " " + " ".join(rnd.choices(WORDS, k=60)) for _ in range(40)]
    return out + ["", None, " \n\t ", "one two", "ONE  two", "one two three", "a b c d e", "a b c d e",
                  "the " * 3000, "été 你好 \U0001f642", "x" * 40000, out[7], out[7]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, score double")


def test_near_copies_equal_brute_force(docs, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = {r[0]: (r[1], r[2]) for r in near_copies.near_copy_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_near_copies_in_several_blocks(docs, monkeypatch):
    whole = sorted(near_copies.near_copy_groups(docs).collect())
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 4)
    assert sorted(near_copies.near_copy_groups(docs).collect()) == whole


def test_near_copies_in_falling_id_order(spark):
    words = WORDS[:100]
    rows = [(7, " ".join(words)), (5, " ".join(words)), (3, " ".join(words[:95])), (2, "another text")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(table).collect()}
    assert found == {7: 3, 5: 3, 3: 3, 2: 2}


def test_pieces_equal_the_library_and_decode_to_the_text(docs, texts):
    path = pieces.tokenizer_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = pieces.decode(pieces.encode(docs, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["decoded"] == row["text"] and row["component"] == "clash"
        assert row["piece_ids"] == (None if row["text"] is None else library.encode(row["text"]))


def test_base_spans_equal_the_plain_patterns():
    rnd = random.Random(1)
    # Made-up fragments that resemble personal data.
    parts = ["ab.c@mail.example.com", "@", "a@b", "x@y.z@w.v", "1.2.3.4.5.6.7.8", "999.1.1.1", "10.0.0.1",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+44", "..", " ", "-", "7"]
    for _ in range(500):
        text = "".join(rnd.choices(parts, k=8))
        plain = [(m.start(), 0, m.end()) for m in re.finditer(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        plain += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(p) < 256 for p in m.group().split("."))]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            d = [int(c) for c in re.sub("[^0-9]", "", m.group())][::-1]
            if 14 <= len(d) <= 19 and sum(d[::2] + [x * 2 - 9 * (x > 4) for x in d[1::2]]) % 10 == 0:
                plain.append((m.start(), 2, m.end()))
        plain += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
                  if 10 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
        assert private_data.base_spans(text) == sorted(plain), text


def test_private_data_is_replaced_and_other_columns_stay(spark):
    # Invented contact data.
    rows = [(1, "mail me: jo@mail.example.com or +1 (017) 555-7713.", "en"), (2, None, None), (3, "", "x"),
            (4, "call (017) 555-7713 or jo (at) mail.example.com", "en"), (5, "no data, 12 of 15", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    weights = private_data.fit(docs)
    text = {r["doc_id"]: r["text"] for r in private_data.redact(docs, weights).collect()}
    assert text == {1: "mail me: [EMAIL] or [PHONE].", 2: None, 3: "", 5: rows[4][1],
                    4: "call [PHONE] or [EMAIL]"}
    assert private_data.find(docs.limit(0), private_data.fit(docs.limit(0))).count() == 0


def test_languages_of_held_out_texts(spark, sf0001, docs, texts):
    real = spark.read.parquet(f"{sf0001}/documents.parquet")
    model = language.fit(real.filter(language.fold("doc_id", 3) != 1))
    rows = language.identify(real.filter(language.fold("doc_id", 3) == 1), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97 and all(r["accepted"] for r in rows)
    found = {r["doc_id"]: r for r in language.identify(docs, model, ["doc_id"]).collect()}
    assert len(found) == len(texts)
    assert all((found[i]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", t or ""))
               for i, t in enumerate(texts))
    strange = spark.createDataFrame([(1, "здравствуй " * 20)],
                                    "doc_id long, text string")
    assert not language.identify(strange, model).first()["accepted"]
    nothing = language.identify(docs, language.fit(real.limit(0)), ["doc_id"]).collect()
    assert {(r["lang_pred"], r["score"], r["accepted"]) for r in nothing} == {("und", 0.0, False)}


def test_languages_with_a_single_text_are_learnt(spark):
    # Made-up languages: each has letters of its own.
    letters = ["abcde", "fghij", "klmno", "pqrst", "uvwxy"]
    rows = [(k, " ".join(random.Random(k).choices(part, k=60)), part) for k, part in enumerate(letters)]
    rows += [(9, rows[0][1], rows[0][2])] * 60
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert model.languages == letters
    assert all(r["lang"] == r["lang_pred"] and r["accepted"] for r in language.identify(docs, model).collect())


def test_quality_of_held_out_texts(spark, sf0001, docs, texts):
    # The smallest tables have few labels; the next scale has enough.
    base = os.path.join(os.path.dirname(sf0001), "sf0.01")
    scored = text_quality.quality_job(spark, base).filter("held_out")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality")
    rows = scored.join(labels, "doc_id").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    real = spark.read.parquet(f"{base}/documents.parquet")
    odd = text_quality.score(docs, text_quality.fit(real, real)).collect()
    assert len(odd) == len(texts) and all(0 <= r["score"] <= 1 for r in odd)
    nothing = text_quality.fit(real.limit(0), real)
    assert {r["score"] for r in text_quality.score(docs, nothing).collect()} == {0.5}
    assert text_quality.score(docs.limit(0), text_quality.fit(real.limit(0), real.limit(0))).count() == 0


def test_fingerprints_hold_up_when_half_of_a_text_changes():
    rnd = random.Random(2)
    a, b = (" ".join(rnd.choices(WORDS, k=900)) for _ in range(2))
    half = a[:len(a) // 2] + b[:len(a) // 2]
    rank = np.arange(1024)[::-1].copy()
    x, y, z, again, empty, short = fingerprints.fingerprints([a, b, half, a, None, "hi"], rank)
    assert (x == again).all() and len(empty) == 0 and len(short) == 1
    assert fingerprints.likeness(x, again) == 1 and fingerprints.likeness(empty, x) == 0
    assert fingerprints.likeness(x, z) > 0.3 > 0.1 > fingerprints.likeness(x, y)


def test_entropy_levels_equal_a_direct_count():
    data = np.frombuffer(b"the quick brown fox " * 9 + bytes(range(100)), np.uint8)
    direct = [6 + sum(n / 64 * np.log2(n / 64) for n in Counter(data[k:k + 64].tolist()).values())
              for k in range(len(data) - 63)]
    level = fingerprints._entropy_levels(data)
    assert np.abs(level - (6 - np.array(direct)) / 6 * 1023).max() < 1.01


def test_licence_sentences(spark):
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, None), (3, ""), (4, "my licence is old"),
            (5, "Copyright (c) 2020 Jo\nAll rights reserved.\nLicensed under CC BY-NC 4.0."),
            (6, "Licensed under the Apache License,  Version 2.0!")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["licences"] for r in found} == {
        1: ["MIT"], 5: ["CC-BY-NC-4.0", "All-rights-reserved"], 6: ["Apache-2.0"]}


# The standard notices, with a made-up holder.
NOTICES = {
    "MIT": """Copyright (c) 2020 Jo Doe

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.""",
    "BSD-3-Clause": """Copyright (c) 2020, Jo Doe

All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");

you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of
the License, or (at your option) any later version.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of
the License, or (at your option) any later version.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or modify it under the
terms of the GNU Lesser General Public License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU Affero General Public License as published by the Free Software Foundation, either version
3 of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "ISC": """Copyright (c) 2020 Jo Doe

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
}


def test_wrapped_standard_notices(spark):
    """Each notice wrapped at several widths and in one line, bare and in comments, between other text."""
    rows = []
    for name, notice in NOTICES.items():
        for width in (70, 79, 10_000):
            for lead in ("", "# ", " * "):
                lines = [lead + line for part in notice.split("\n\n") for line in [*textwrap.wrap(part, width), ""]]
                rows.append((len(rows), "\n".join(["some code", "", *lines, "more text"]), name))
    rows.append((len(rows), "word " * 50_000 + "\n\n" + rows[0][1], "MIT"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, licences string")
    found = {r["doc_id"]: r["licences"] for r in licences.find_licences(docs).collect()}
    assert found == {k: [name] for k, _, name in rows}
    assert licences.find_licences(docs.limit(0)).count() == 0
