"""Packing round trips, surrogates, toxicity and empty tables. Names, numbers and insults are made up for the tests."""

import os
import re
import zlib

import numpy as np
import pytest
from tenure.llm import licenses, lines, packing, queries, similar, substrings, surrogates, toxicity
from tenure.llm.sampling import held_out

DOCS = "doc_id long, text string, score string"


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "a", "été  \n\n x", "it's 12,000!" * 900] + [f"text {k} " * k for k in range(60)]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), packing.default_ranks()).collect()
    sequences = {}
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(1).integers(1, 200, 300).tolist()
    assigned, fullest = packing.balance(sizes, 12)
    totals = np.bincount(assigned, weights=sizes, minlength=12)
    assert fullest == totals.max() and totals.max() - totals.min() <= 3
    assert np.bincount(packing.fit([600, 600, 600], 1024)).tolist() == [1, 1, 1]


def test_surrogates_keep_format_and_identity(spark):
    texts = [
        "Write to jo.34@mail7.example.org or JO.34@Mail7.example.org, +1 (017) 555-7713",
        "call +1-017-555-7713, card 7536784127813050",
        "Mrs. Anna Smith met Mr. Paul Smith at 35.160.182.195.",
        "nothing here, version 4.0",
        None,
        "",
    ]
    done = surrogates.replace_personal_data(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS), "key")
    found = {r.doc_id: r for r in done.collect()}
    assert [found[k].n_replaced for k in range(6)] == [3, 2, 3, 0, 0, 0]
    assert [found[k].text for k in (3, 4, 5)] == texts[3:]
    mails = re.findall(r"\S+@[\w.]+\w", found[0].text)
    assert mails[0].lower() == mails[1].lower() != "jo.34@mail7.example.org"
    digits = [re.sub(r"\D", "", re.search(r"\+1[ -][\d() -]+", found[k].text)[0]) for k in (0, 1)]
    assert digits[0] == digits[1] != "10175557713"
    names = re.match(r"Mrs\. (\w+) (\w+) met Mr\. (\w+) (\w+) at (\d+\.){3}\d+\.$", found[2].text)
    assert names[2] == names[4] != "Smith"
    assert names[1] in surrogates.FIRST_NAMES["latin", "female"] and names[3] in surrogates.FIRST_NAMES["latin", "male"]


@pytest.mark.parametrize(
    "text,form",
    [
        ("Mr. John Quincy Adams left", r"Mr\. \w+ \w+ \w+ left"),
        ("Mr. John Q. Adams left", r"Mr\. \w+ [A-Z]\. \w+ left"),
        ("Mr. Jean-Paul Sartre left", r"Mr\. \w+ \w+ left"),
        ("Frau Ida Meyer-Schulz left", r"Frau \w+ \w+-\w+ left"),
        ("Señora Maria García López left", r"Señora \w+ \w+ \w+ left"),
        ("Mr. O'Neil; Dr. Peter Smith; (743) 555-3824", r"Mr\. \w+; Dr\. \w+ \w+; \(\d{3}\) \d{3}-\d{4}"),
        ("call 743-555-3824 or 030 1234567", r"call \d{3}-\d{3}-\d{4} or 0\d\d \d{7}"),
    ],
)
def test_no_part_of_a_name_or_number_is_left(spark, text, form):
    done = surrogates.replace_personal_data(spark.createDataFrame([(1, text, "x")], DOCS), "key").first().text
    assert re.fullmatch(form, done)
    parts = set(re.findall(r"\w{3,}", text)) - {"left", "call", "Frau", "Señora", "030"}
    assert not parts & set(re.findall(r"\w{3,}", done))


def test_people_with_one_last_name_stay_apart(spark):
    stems = ["Al", "Bo", "Cy", "Di", "Ed", "Fa", "Gu", "Hy"]
    people = [f"{title} {a}{b.lower()} Smith" for title in ("Mr.", "Mrs.") for a in stems for b in stems[:5]]
    people += [f"Г-н {name} Смирнов" for name in "Антон Богдан Вадим Герман Данила Ефим Захар Игнат Клим Лука Марк Назар Остап Пётр Родион Степан Тихон".split()]
    rows = [(k, f"{name} met Mr. Smith; {name.replace('Mr.', 'Herr')}", "x") for k, name in enumerate(people)]
    texts = [r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, DOCS), "key").orderBy("doc_id").collect()]
    parts = [re.match(r"(\S+) (\w+) (\w+) met Mr\. (\w+); \S+ (\w+) (\w+)$", text).groups() for text in texts]
    assert len({(title, first, last) for title, first, last, *_ in parts}) == len(people)
    assert len({last for _, _, last, *_ in parts[:80]}) == 1 == len({last for _, _, last, *_ in parts[80:]})
    assert all((first, last) == (first_again, last_again) for _, first, last, _, first_again, last_again in parts)
    assert all(last == bare for _, _, last, bare, *_ in parts[:80])
    assert all(re.fullmatch("[А-я]+" if k >= 80 else "[A-z]+", first) for k, (_, first, *_) in enumerate(parts))
    assert all(first.endswith("a") for _, first, *_ in parts[40:80])


def test_toxicity_on_held_out_documents(spark):
    rng = np.random.default_rng(7)
    plain = [f"w{k}" for k in range(300)]
    rows = []
    for k in range(600):
        text = rng.choice(plain, 40).tolist()
        if k % 4 == 0:
            text[int(rng.integers(40))] = str(rng.choice(["grobnik", "zorgface"]))
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows] + [(900, None, "x"), (901, "", "x")], DOCS)
    labels = spark.createDataFrame([(k, label) for k, _, label in rows] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels.where(~held_out()))
    found = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert all((found[k].score >= 0.7) == bool(label) for k, _, label in rows)
    start, end = found[0].spans[0].start, found[0].spans[0].end
    assert rows[0][1].encode()[start:end] in (b"grobnik", b"zorgface")
    assert found[900].score == found[901].score < 0.5
    nothing = toxicity.learn(docs, labels.where("toxic = 9"))
    assert all(r.score < 0.5 for r in toxicity.score_documents(docs, nothing).collect())


@pytest.mark.parametrize(
    "job",
    [
        lambda d: packing.pack_documents(d, packing.default_ranks()),
        lambda d: similar.group_similar(d, 3, 90),
        lambda d: surrogates.replace_personal_data(d, "key"),
        lines.without_repeated_lines,
        licenses.scan_licenses,
        substrings.without_repeated_bytes,
    ],
)
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], DOCS)).collect() == []
