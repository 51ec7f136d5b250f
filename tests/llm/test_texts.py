"""Operators that look at each text by itself, against slow definitions.

All names, numbers and messages in the texts are made up for these tests.
"""

from __future__ import annotations

import os
import re
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yardstick.llm import contamination, licenses, personal_data, tokens
from yardstick.llm.labelled_pages import labelled_pages
from yardstick.llm.pages import PageModel, PageTree, extract_text


def documents(spark, *texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, spans string")


# Personal data

PERSONAL = [
    None,
    "",
    "Write to a.b+c@mail.example.com, or x@y.example.",
    "a@b.cd@e.fg and a@b.c_d@e.f.g, not a@b",
    "Hosts 10.0.0.1, 256.1.1.1, 1.2.3.4.5.6.7.8 and 999.1.2.3.4",
    "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; 4111-1111-1111-1111 7 and 12 4111111111111111",
    "Call +1 (555) 010-9999 or +44 20 7946 0958) now; +1 23",
    "é😀 +15550109999 😀 4111111111111111",
    "Mail 10.0.0.1@host.example or 4111111111111111@host.example",
    "a" * 50_000 + " " + "1" * 20_000 + " " + "+" * 5_000 + "b@c" + ".d" * 5_000,
]
SLOW = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(match):
    digits = [int(c) for c in reversed(match) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def confirmed(kind, match):
    digits = sum(c.isdigit() for c in match)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
        "card": 12 <= digits <= 19 and luhn(match),
        "phone": 9 <= digits <= 15,
    }[kind]


def test_personal_data_spans_match_plain_patterns(spark):
    found = personal_data.find_personal_data(documents(spark, *PERSONAL)).orderBy("doc_id").collect()
    for text, row in zip(PERSONAL, found):
        if len(text or "") > 40_000:  # the plain email pattern takes minutes here
            assert [s.kind for s in row.personal_data] == ["email"]
            continue
        expected = sorted(
            (m.start(), rank, m.end())
            for rank, (kind, pattern) in enumerate(SLOW.items())
            for m in re.finditer(pattern, text or "")
            if confirmed(kind, m[0])
        )
        assert [(s.start, s.rank, s.end) for s in row.personal_data if s.kind in SLOW] == expected, text


def test_checksums_and_context_decide_the_other_kinds(spark):
    texts = [
        "IBAN GB82 WEST 1234 5698 7654 32 please",
        "IBAN GB83 WEST 1234 5698 7654 32 please",
        "My SSN is 078-05-1120.",
        "Part 078-05-1120 fits.",
    ]
    found = personal_data.find_personal_data(documents(spark, *texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in row.personal_data] for row in found] == [["iban"], [], ["ssn"], []]


def test_masking_keeps_the_rest_of_the_text(spark):
    masked = personal_data.mask_personal_data(documents(spark, "é a@b.example, +1 555 010 9999!", None, "none"))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["é <email>, <phone>!", None, "none"]
    assert masked.columns == ["doc_id", "text", "spans"]


# Licences


def test_licences_from_sentence_sequences(spark):
    texts = [
        None,
        "Words.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License.",
        "a | b\nreleased under the mit license",
        'Permission is hereby granted: not the licence.',
        licenses.SENTENCES["mit-grant"].replace("software and", "software\nand") + ":\n\n" + licenses.SENTENCES["mit-keep"] + ".",
        "All rights reserved.",
    ]
    found = licenses.scan_licenses(documents(spark, *texts)).orderBy("doc_id").select("licenses.*").collect()
    assert [r.names for r in found] == [[], ["Apache-2.0", "MIT"], ["MIT"], [], ["MIT"], []]
    assert found[5].unmatched == ["reserved"]


APACHE_HEADER = """Copyright 2020 Someone

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GNU_HEADER = """This {} is free software; you can redistribute it and/or
modify it under the terms of the GNU {} General Public
License as published by the Free Software Foundation; either
version {} of the License, or (at your option) any later version."""
NOTICES = {
    **{"\n".join(f"{mark} {line}".rstrip() for line in APACHE_HEADER.split("\n")): ["Apache-2.0"] for mark in ("#", " *", "//", "@rem")},
    "The ASF licenses this file to You under the Apache License, Version 2.0": ["Apache-2.0"],
    "This project is licensed under the MIT License - see the LICENSE file.": ["MIT"],
    "This project is not licensed under the MIT License.": [],
    "Licensed under either of Apache License, Version 2.0 (LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0)"
    " or MIT license (LICENSE-MIT) at your option.": ["Apache-2.0", "MIT"],
    GNU_HEADER.format("library", "Lesser", "2.1"): ["LGPL-2.1-or-later"],
    GNU_HEADER.format("program", "Affero", "3"): ["AGPL-3.0-or-later"],
    "Licensed under the GNU General Public License, version 3 or later.": ["GPL-3.0-or-later"],
    "Released under GPLv2+": ["GPL-2.0-or-later"],
    "Distributed under the GNU GPL v3.": ["GPL-3.0-only"],
    "These materials are made available under the terms of the Eclipse Public License v2.0": ["EPL-2.0"],
    licenses.SENTENCES["isc-grant"] + ".": ["ISC"],
    licenses.SENTENCES["unlicense"] + ".": ["Unlicense"],
    "Shared under a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
    "name: tool\nlicense: MIT\n": ["MIT"],
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 OR mit) */\nint x;": ["GPL-2.0-or-later", "MIT"],
    "# SPDX-License-Identifier: Artistic-2.0": ["Artistic-2.0"],
    "are met:\n1. ".join([licenses.SENTENCES["bsd-redistribute"].removesuffix("are met"), licenses.SENTENCES["bsd-source"]])
    + f".\n2. {licenses.SENTENCES['bsd-binary']}.\n3. Neither the name of Some Company nor the names of its contributors may be used"
    " to endorse or promote products derived from this software without specific prior written permission.": ["BSD-3-Clause"],
    "=" * 50_000 + "." * 50_000 + " license " + "or " * 20_000: [],
}


def test_licences_from_common_notices(spark):
    found = licenses.scan_licenses(documents(spark, *NOTICES)).orderBy("doc_id").select("licenses.names").collect()
    assert {text[:80]: row.names for text, row in zip(NOTICES, found)} == {text[:80]: names for text, names in NOTICES.items()}


# Benchmark passages


def test_benchmark_windows(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, passage), (2, "short item"), (10, "SHORT, item!"), (3, None), (4, "..."), (None, "nameless words")], "item_id long, text string")
    docs = documents(spark, f"Before {passage.upper()} after", "a short-item here", None, "nine ten eleven twelve", "nameless words", "")
    for block_characters in (contamination.BLOCK_CHARACTERS, 30):
        marked = contamination.mark_contamination(docs, items, block_characters=block_characters)
        rows = marked.orderBy("doc_id").select("contamination.*", contamination.hit_words(F.col("contamination.ranges")).alias("hit")).collect()
        assert [(r.n_words, r.hit, r.items) for r in rows] == [(14, 12, ["1"]), (4, 2, ["10", "2"]), (0, 0, []), (4, 0, []), (2, 2, []), (0, 0, [])]
    assert [r.doc_id for r in contamination.drop_contaminated(docs, items).orderBy("doc_id").collect()] == [2, 3, 5]
    cut = contamination.cut_contaminated(docs, items).orderBy("doc_id").collect()
    assert [r.text for r in cut] == ["Before  after", "a  here", None, "nine ten eleven twelve", "", ""]
    assert contamination.drop_contaminated(docs, items.limit(0)).count() == 6


# Tokens


def test_token_counts_equal_the_tokenizer(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    every_sign = ["".join(map(chr, range(start, start + 512))) for start in range(0, 0x3200, 512) if not 0xD800 <= start < 0xE000]
    texts = ["", "It's  a\n\n test's   ", "x<|endoftext|>y z", " <|endoftext|> ", "½²Ⅷ a1b2", "😀 é  x\x1c\x1f\x85y", "ab" * 5000, *every_sign]
    counted = tokens.count_tokens(documents(spark, *texts, None), content).orderBy("doc_id").collect()
    expected = [len(code.ids) for code in Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)]
    assert [r.n_tokens for r in counted] == [*expected, 0]


# Pages

PAGES = {
    "<article><h1>A &amp; B</h1><p>one\n two<br>three<p>four</article><footer>&copy; x</footer>": "A & B\n\none two three\n\nfour",
    '<body><nav><a href="/">Home</a></nav><div id="content"><h1>T</h1><p>Short.</p><p>Some more words in it.</p>'
    '<div class="comments"><p>I like this a lot!</p></div></div><div class="sidebar"><p>Popular</p></div>': "T\n\nShort.\n\nSome more words in it.",
    "<main><p>Text of the page, a sentence long.</p><script>var t='</p>'</script><form>Subscribe</form></main>": "Text of the page, a sentence long.",
    "<article><p>Energy is <math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation encoding='application/x-tex'>"
    "{E=m}</annotation></semantics></math> in these units.</p></article>": "Energy is E=m in these units.",
    "": "",
    "<p>": "",
}


def test_page_texts(spark):
    pages = spark.createDataFrame([(i, html, "u") for i, html in enumerate([*PAGES, None])], "page_id long, html string, title string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == [*PAGES.values(), ""]


def test_message_passing_gives_exact_marginals():
    """Against the sum over all states of a small tree."""
    from itertools import product

    model = PageModel(labelled_pages())
    nodes = [(-1, ("root",)), (0, ("<div>",)), (1, ("<p>",)), (2, ("text", "length 5, links 0")), (1, ("<ul>",)), (4, ("text", "length 2, links 3"))]
    weights = {}
    for states in product((0, 1), repeat=len(nodes)):
        weight = 1.0
        for i, (parent, signs) in enumerate(nodes[1:], 1):
            weight *= model.follow[signs[0] == "text"][states[parent]][states[i]] * (model.evidence(signs) if states[i] else 1)
        weights[states] = weight
    total = sum(weights.values())
    exact = [sum(w for s, w in weights.items() if s[i]) / total for i in range(len(nodes))]
    assert model.marginals(nodes) == pytest.approx(exact)


def test_an_unclosed_button_hides_only_itself():
    page = "<article><h1>The old mill stood by the river</h1><div><button>Share</div><p>{}</p></article>"
    tree = PageTree(page.format("The miller had worked there for thirty years."))
    assert list(tree.texts.values()) == ["The old mill stood by the river", "The miller had worked there for thirty years."]


def test_stray_end_tags_take_no_search():
    start = time.process_time()
    tree = PageTree("<div>" * 30_000 + "x</section>" * 30_000)
    assert len(tree.texts) == 30_000 and time.process_time() - start < 10


def test_many_spans_in_one_text(spark):
    text = " ".join(f"a{i}@b.org" for i in range(3000))
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.find_personal_data(documents).first().personal_data
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer(r"\S+", text)]
    assert personal_data.mask_personal_data(documents).first().text == " ".join(["<email>"] * 3000)
