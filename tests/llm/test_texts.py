"""Personal data, license notices and quality rules against plain Python on small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from kpimart.llm.licenses import TEMPLATES, find_licenses
from kpimart.llm.perplexity import quality
from kpimart.llm.personal_data import find_personal_data, mask_personal_data

from .conftest import ODD, prose


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(text):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits(text)))) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(v)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
}


def test_base_kinds_equal_a_plain_search(documents):
    pick = random.Random(4)
    # made-up parts that form addresses and numbers, and nearly do
    parts = ["1", "23", "+", ".", " ", "-", "(", "a", "@", "b.c", "255", "x@y.z", "4111 1111 1111 1111", "1.2.3.4", "\U0001F600", "+1 (974) 555-3436"]
    texts = [*ODD[:-2], *("".join(pick.choice(parts) for _ in range(pick.randrange(25))) for _ in range(1500))]
    rows = find_personal_data(documents(texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        expected = sorted((m.start(), rank, m.end()) for rank, (p, good) in enumerate(KINDS.values()) for m in re.finditer(p, text or "") if good(m[0]))
        assert [(s["start"], s["rank"], s["end"]) for s in row["spans"] if s["rank"] < 4] == expected, text


def test_checksums_and_context_decide(documents):
    # made-up credentials and numbers
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "IBAN DE89 3704 0044 0532 0130 01.", 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"',
             "commit 24be64439e3e49cf46b2d7c90f3602a3d0b907ff", "tel 030 1234567", "sum 030 1234567", None]
    masked = [r["text"] for r in mask_personal_data(documents(texts)).orderBy("doc_id").collect()]
    assert masked == ["IBAN [IBAN].", texts[1], 'token = "[SECRET]"', texts[3], "tel [NUMBER]", texts[5], None]


def test_account_numbers_end_where_their_country_says(documents):
    # made-up text around well-known example numbers
    numbers = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "NO93 8601 1117 947"]
    rests = [" The rest", " BIC COBADEFF", " 2024-01-01", " 7", ", A1", ""]
    texts = [f"to {n}{rest}" for n in numbers for rest in rests]
    masked = [r["text"] for r in mask_personal_data(documents([*texts, "to DE89370400440532013000X"])).orderBy("doc_id").collect()]
    assert masked == [f"to [IBAN]{rest}" for _ in numbers for rest in rests] + ["to DE89370400440532013000X"]


def test_many_spans_in_one_text(documents):
    text = "1.2.3.4 x@y.z " * 700
    row = find_personal_data(documents([text])).first()
    assert [(s["kind"], s["start"]) for s in row["spans"]] == [p for k in range(700) for p in (("ip", 14 * k), ("email", 14 * k + 8))]
    assert mask_personal_data(documents([text])).first()["text"] == "[IP] [EMAIL] " * 700


def test_license_notices(documents):
    texts = [*ODD, *(f"{prose(k, 30)}\n{text}\n{prose(k + 50, 30)}" for k, (_, text) in enumerate(TEMPLATES)),
             "released under THE mit license", "the License says nothing", TEMPLATES[1][1].replace("merge, ", "").replace("sell", "trade")]
    rows = find_licenses(documents(texts)).orderBy("doc_id").collect()
    found = [sorted({n["license"] for n in r["notices"]}) for r in rows]
    assert found == [[]] * len(ODD) + [[name] for name, _ in TEMPLATES] + [["MIT"], [], ["MIT"]]
    first = rows[len(ODD)]["notices"][0]
    assert (first["first"], first["end"], first["coverage"]) == (30, 35, 1.0)
    assert 0.9 < rows[-1]["notices"][0]["coverage"] < 1


def test_versions_and_variants_are_told_apart(documents):
    gpl = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    cases = {"Licensed under CC BY 4.0": ["CC-BY-4.0"], "Licensed under CC BY-SA 3.0": ["CC-BY-SA-3.0"], gpl.format(2): ["GPL-2.0"],
             gpl.format(3): ["GPL-3.0"], "Released under the Other License.": [], "Licensed under the Mozilla Public License, version 2.0": ["MPL-2.0"]}
    rows = find_licenses(documents(list(cases))).orderBy("doc_id").collect()
    assert [[n["license"] for n in r["notices"]] for r in rows] == list(cases.values())


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_plain_ones(documents):
    texts = [*ODD, "a\nb\na\n\n \n a\nb", prose(1, 30) + " " + prose(1, 30), "é# <b>|\n" * 9, "from " * 40]
    rows = quality(documents(texts)).orderBy("doc_id").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for text, row in zip(texts, rows, strict=True):
        expected = plain_measures(text)
        assert tuple(row[n] for n in names) == expected
        assert row["base_failed"] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])


def test_unusual_characters_are_rejected_and_clean_text_is_kept(documents):
    clean = [prose(k, 200) for k in range(60)]
    rows = quality(documents([*clean, " ".join("%&#$" * 3 for _ in range(60)).replace("%", "%Q")])).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True] * 60 + [False]


def chained(seed, n, words):
    """Made-up text in which each word has few possible successors."""
    pick, at, out = random.Random(seed), seed, []
    for _ in range(n):
        at += pick.choice((1, 2, 5))
        out.append(words[at % len(words)])
    return out


def test_scrambled_words_and_letters_are_rejected_in_any_script(documents):
    # made-up words, and texts scrambled on purpose
    pick = random.Random(8)
    words = ["".join(pick.choice("абвгдежзиклмнопрст") for _ in range(6)) for _ in range(300)]
    clean = [chained(k, 300, words) for k in range(80)]
    order = pick.sample(clean[0], 300)
    letters = ["".join(pick.sample(w, len(w))) for w in clean[1]]
    rows = quality(documents([" ".join(t) for t in (*clean, order, letters)])).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True] * 80 + [False] * 2


def test_frequent_junk_does_not_widen_the_band(documents):
    # made-up texts, a quarter of them with deliberate junk after every word
    clean = [prose(k, 200) for k in range(60)]
    junk = [" ".join(w + mark for w in prose(k, 200).split()) for k, mark in enumerate(["&&&", "$$$", " |", "###"] * 5, 100)]
    rows = quality(documents([*clean, *junk])).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True] * 60 + [False] * 20


@pytest.mark.parametrize("operator", [quality, find_licenses, find_personal_data, mask_personal_data])
def test_no_documents(documents, operator):
    assert operator(documents([])).collect() == []
