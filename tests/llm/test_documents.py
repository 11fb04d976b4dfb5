"""The document operators against plain Python versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from tarmac.llm import (
    byte_pairs, decontamination, near_duplicates, personal_data, quality, repeated_passages, sharding, token_counts, toxicity)

SCHEMA = "doc_id bigint, text string, spans string, score double, ids int, items int, component_id int, tile int"


def corpus(seed: int = 5) -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, edited copies, shared passages, short, blank and missing texts."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 5))) for _ in range(300)]
    passage = " ".join(draw.choices(words, k=40))
    texts: list[str | None] = [None, "", " \n\t ", "One two", "one  TWO", "one two three four five", passage]
    for _ in range(12):
        own = draw.choices(words, k=draw.randint(30, 90))
        texts += [" ".join(own), "\n".join(own).upper()]
        for _ in range(4):
            edited = list(own)
            for place in draw.sample(range(len(own)), draw.randint(1, 4)):
                edited[place] = draw.choice(words)
            texts.append(" ".join(edited))
        texts.append(" ".join(own[:20]) + " " + passage + " " + " ".join(own[20:]))
    texts.append(" ".join(draw.choices(words, k=30_000)))
    return list(zip(draw.sample(range(1000), len(texts)), texts))


def frame(spark, rows):
    """Documents with more columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", 1.0, 2, 3, 4, 5) for row in rows], SCHEMA).repartition(3)


def test_near_duplicates_equal_brute_force(spark):
    rows = corpus()
    words = {doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for doc_id, text in rows}
    sets = {doc_id: {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set() for doc_id, own in words.items()}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc_id: low if root == high else root for doc_id, root in group.items()}
    found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in found} == {
        doc_id: (len(sets[doc_id]), group[doc_id], group[doc_id] == doc_id) for doc_id in sets}
    assert len(set(group.values())) < len(group) - 12


def test_repeated_passages_equal_brute_force(spark):
    rows = corpus(6)
    seen, wanted = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        gone = {i + k for i, window in enumerate(windows) if window in seen for k in range(13)}
        seen.update(windows)
        wanted[doc_id] = (len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone))
    found = repeated_passages.without_repeated_passages(frame(spark, rows)).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept) for row in found} == wanted
    assert sum(removed for _, removed, _ in wanted.values()) > 400


def test_operators_accept_empty_tables_and_rows_without_ids(spark):
    for operator in (near_duplicates.near_duplicates, repeated_passages.without_repeated_passages):
        assert operator(frame(spark, [])).count() == 0
        assert operator(frame(spark, [(None, "a b c d e f"), (None, None), (3, "a b c d e f"), (3, "a b c d e f")])).count() == 4


def test_encoding_equals_the_tokenizer(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, draw = Tokenizer.from_file(file), random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "'s", "é", "\x1c", "\xa0", ".", "12", "中", "<|endoftext|>", "🙂", "\x00", "x" * 50, "'RE", "²"]
    rows = [*corpus(), *((2000 + n, "".join(draw.choices(parts, k=draw.randint(0, 12)))) for n in range(500))]
    for row in byte_pairs.encoded(frame(spark, rows), file).select("text", "ids", "decoded").collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_token_counts_equal_the_unigram_tokenizer():
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256)), *pieces.items()]
    tokenizer, counter = Tokenizer(models.Unigram(vocabulary, 0, True)), token_counts.PieceCounter(pieces)
    for text in [*(text or "" for _, text in corpus()), "a  b", "   ", "中文 字🙂🙂x", "é", "\n\n a"]:
        marked = "▁" + text.replace(" ", "▁") if text else ""
        assert counter.count(text) == len(tokenizer.encode(marked, add_special_tokens=False).ids)


def test_personal_data(spark):
    # Invented contact details.
    text = ("é Mail ann.b@x.example.org, host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111, not 4111 1111 1111 1112. "
            "Call +44 (20) 7946-0000. IBAN GB82 WEST 1234 5698 7654 32; ssn 123-45-6789 but order 123-45-6789x")
    spans = [(span["kind"], text[span["start"]:span["end"]]) for span in personal_data.spans_in(text)]
    assert spans[:6] == [
        ("email", "ann.b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0000"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "123-45-6789")]
    rows = frame(spark, [(1, text), (2, None), (3, ""), (4, "clean text 12")])
    masked = {row.doc_id: row.text for row in personal_data.without_personal_data(rows).collect()}
    assert "[EMAIL], host [IP] not 10.0.0.256" in masked[1] and masked[2] is None and (masked[3], masked[4]) == ("", "clean text 12")
    assert personal_data.with_personal_data(rows).where("size(spans) > 0").count() == 1


@pytest.mark.parametrize("text", [
    "IBAN {} BIC ABCDESMM", "IBAN {} CODE 1234", "IBAN {} {}", "account AB12 {}", "account ES12 {}", "account {}", "account {}."])
def test_account_numbers_among_other_capitals(text):
    # Made-up account numbers of the kind that banks print as examples.
    for number in ("ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"):
        for written in (number, number.replace(" ", "")):
            whole = text.replace("{}", written)
            found = [whole[span["start"]:span["end"]] for span in personal_data.spans_in(whole) if span["kind"] == "iban"]
            assert found == [written] * text.count("{}")


@pytest.mark.parametrize("kind, pattern, found", [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", personal_data.emails),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda text: (m.span() for m in personal_data.IP.finditer(text)))])
def test_fast_patterns_equal_plain_ones(kind, pattern, found):
    draw, parts = random.Random(2), ["a", "b.c", "@", "x@y.z", ".", "-", "1", "300", "4.4.4.4", " ", "1.2.3.4.5", "_", "é", "a@b.c"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert [match.span() for match in re.finditer(pattern, text)] == list(found(text))


def test_benchmark_questions_with_other_numbers(spark):
    # An invented question.
    question = "A train leaves at 9 with 40 people and 9 dogs, then Mary adds 12 kg of coal before the long way home."
    changed = question.replace("9", "7").replace("40", "55").replace("Mary", "Peter").replace("12 kg", "30 lb")
    mixed = "A train leaves at 9 with 40 people and 8 dogs, then Mary adds 12 kg of coal."
    rows = frame(spark, [(1, f"Intro words. {question} End."), (2, f"Intro. {changed}"), (3, mixed), (4, None), (5, "A train leaves."), (6, "")])
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "short one"), (10, question)], "item_id bigint, text string")
    found = {row.doc_id: row["items"] for row in decontamination.with_benchmark_items(rows, benchmark).select("doc_id", "items").collect()}
    assert found[1] == found[2] == [7, 10] and not any(found[doc_id] for doc_id in (4, 5, 6))
    assert not decontamination.consistent(np.array([1, 1]), np.array([2, 3]))


def test_short_benchmark_questions_in_unchanged_wording(spark):
    # Invented questions.
    questions = ["What is 17 times 23?", "Define entropy.", "12 14 16 18 20 22 24 26 28 30 32 34 36 38", "* *", ""]
    texts = ["Q: what is 17 times 23? A: 391", "He said: define entropy!", f"Go on: {questions[2]} 40", "* * * What is 18 times 23?", None]
    benchmark = spark.createDataFrame([*enumerate(questions)], "item_id bigint, text string")
    found = decontamination.with_benchmark_items(frame(spark, [*enumerate(texts)]), benchmark).select("doc_id", "items").collect()
    assert {row.doc_id: row["items"] for row in found} == {0: [0], 1: [1], 2: [2], 3: [], 4: []}


@pytest.mark.parametrize("number, other", [("5kg", "7kg"), ("10km", "3.5km"), ("£5", "£12"), ("5€", "70€"), ("-₹5", "₹9"), ("$5", "$6")])
def test_benchmark_questions_with_units_written_together(number, other):
    # An invented question.
    question = "a farmer fills every one of the old sacks with {} before the sun goes down behind the hill again"
    items = decontamination.Items([(7, question.format(number).encode())])
    assert items.in_text(question.format(other).encode().split(), decontamination.Template(items.ordinary)) == [7]


def test_benchmark_questions_in_capitals(spark):
    # An invented question.
    question = "Él año pasado la señora Núñez contó árboles en su jardín y después volvió a su casa."
    rows = frame(spark, [(1, f"ANTES. {question.upper()} FIN"), (2, question.replace("Núñez", "Ávila")), (3, "El año pasado no hubo nada que contar.")])
    benchmark = spark.createDataFrame([(7, question)], "item_id bigint, text string")
    found = decontamination.with_benchmark_items(rows, benchmark).where("size(items) > 0")
    assert {row.doc_id for row in found.collect()} == {1, 2}


@pytest.mark.parametrize("question, changed", [
    ("Tom has 3 apples. Tom buys 5 more apples at the old market.", "Ann has 4 apples. Ann buys 9 more apples at the old market."),
    ("Later Anna pays for 1500 tiles and carries 15 kg of sand home", "Later Mary Ann pays for 2 300 tiles and carries twenty-five pounds of sand home"),
    ("We saw Tom's dog chase 12kg of sausages around the yard", "We saw Ann's dog chase 7 kg of sausages around the yard")])
def test_benchmark_questions_with_longer_names_and_numbers(question, changed):
    # Invented questions.
    items = decontamination.Items([(7, question.encode())])
    assert items.in_text(f"Read this: {changed} Thanks.".encode().split(), decontamination.Template(items.ordinary)) == [7]


def test_question_words_are_no_names():
    # Invented questions; the texts are clean.
    items = decontamination.Items([(7, b"Who is the author of Emma?"), (8, b"entropy"), (9, b"Was it ever the tallest of all towers?")])
    for text in (b"Homer is the author of Troy.", b"The entropy grows.", b"Paris, it ever the tallest of all towers?"):
        assert items.in_text(text.split(), decontamination.Template(items.ordinary)) == []


def test_random_benchmark_templates():
    # Made-up questions: every placeholder is filled anew, once consistently and once with one value for two of them.
    draw = random.Random(5)
    plain = ["walks", "under", "green", "river", "slowly", "behind", "carries", "toward", "window", "old"]
    names, numbers = ["Tom", "Mary Ann", "Peter", "Zoe", "Jean Luc Roy"], ["3", "fifteen", "2 300", "7kg", "40 km", "twenty-one"]
    for _ in range(300):
        pattern = [part for _ in range(6) for part in (*draw.sample(plain, 2), draw.choice("ABXY"))]
        fill = [dict(zip("ABXY", draw.sample(names, 2) + draw.sample(numbers, 2))) for _ in range(2)]
        item, text = (" ".join(values.get(part, part) for part in pattern) for values in fill)
        items = decontamination.Items([(7, item.encode())])
        template = decontamination.Template(items.ordinary)
        assert items.in_text(f"so {text} again".encode().split(), template) == [7]
        merged = fill[1] | {"B": fill[1]["A"], "Y": fill[1]["X"]}
        windows = [set(pattern[start:start + decontamination.WINDOW]) for start in range(len(pattern) - decontamination.WINDOW + 1)]
        clash = all({"A", "B"} <= window or {"X", "Y"} <= window for window in windows)
        text = " ".join(merged.get(part, part) for part in pattern)
        assert items.in_text(text.encode().split(), template) == ([] if clash else [7])


def test_templates_do_not_depend_on_remembered_words():
    texts = [f"Tom{n} saw {n} red cars. Then {n}kg of sand, twenty-{n} and Zoe{n % 3} again".split() for n in range(20)]
    small, large = decontamination.Template(limit=14), decontamination.Template()
    for words in ([word.encode() for word in text] for text in [*texts, texts[0] * 2, sum(texts, []), texts[3], []]):
        assert all(np.array_equal(a, b) for a, b in zip(small.of(words), large.of(words)))


def test_benchmark_in_several_blocks(spark, monkeypatch):
    # Invented questions.
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 1)
    benchmark = spark.createDataFrame([(1, "Define entropy."), (2, "Name three rivers."), (3, "Draw a cat.")], "item_id bigint, text string")
    rows = frame(spark, [(1, "define entropy. Then: draw a cat."), (2, "Name three rivers."), (3, None)])
    found = decontamination.with_benchmark_items(rows, benchmark).select("doc_id", "items").collect()
    assert {row.doc_id: row["items"] for row in found} == {1: [1, 3], 2: [2], 3: []}


def test_shards_are_even_and_grow_into_the_new_one_only(spark):
    rows = frame(spark, [*((n, "é" * (n % 7)) for n in range(4000)), (None, None), (5, "again")])
    placed = sharding.sharded(rows, [1.0] * 24).toPandas()
    assert len(placed) == 4002 and set(placed["shard"]) == set(range(24)) and placed["size"].min() == 8
    assert all(sorted(part) == list(range(len(part))) for _, part in placed.groupby("shard")["slot"])
    moved = placed[placed["shard"] != placed["grown_shard"]]
    assert set(moved["grown_shard"]) == {24} and 80 < len(moved) < 260
    heavy = sharding.sharded(rows, [3.0] + [1.0] * 23).toPandas()
    assert (heavy["shard"] == 0).sum() > 330


def test_classifiers_find_what_was_labelled(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    rows, labels = [], []
    for n in range(700):
        text, bad = draw.choices(words, k=draw.randint(10, 60)), n % 3 == 0
        if bad:
            text[draw.randrange(len(text))] = "Vilest" + draw.choice(["", "ly!", "x"])  # an invented insult
        rows.append((n, " ".join(text)))
        labels.append((n, int(bad)))
    documents = frame(spark, [*rows, (9001, None), (9002, "")])
    learnt = spark.createDataFrame([row for row in labels if row[0] < 500], "doc_id bigint, label int")
    scores = {row.doc_id: row.score for row in toxicity.scored(documents, toxicity.trained(documents, learnt)).collect()}
    assert sum((scores[n] >= 0.3) == bool(bad) for n, bad in labels[500:]) > 190 and 0 <= scores[9001] == scores[9002] <= 1
    loud = frame(spark, [(n, text.upper() + "!!" if n % 3 == 0 else text) for n, text in rows] + [(9001, None)])
    scores = {row.doc_id: row.score for row in quality.scored(loud, quality.trained(loud, learnt)).collect()}
    assert sum((scores[n] >= 0.5) == bool(bad) for n, bad in labels[500:]) > 190 and 0 <= scores[9001] <= 1
    for module in (toxicity, quality):
        assert module.scored(documents, module.trained(documents, learnt.limit(0))).count() == 702


def test_toxicity_is_learnt_from_long_texts_too(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    rows = []
    for n in range(240):
        text = draw.choices(words, k=900)
        if n % 2:
            text[::150] = ["vilest"] * 6  # an invented insult
        rows.append((n, " ".join(text)))
    documents = frame(spark, rows)
    learnt = spark.createDataFrame([(n, n % 2) for n in range(160)], "doc_id bigint, label int")
    scores = {row.doc_id: row.score for row in toxicity.scored(documents, toxicity.trained(documents, learnt)).collect()}
    assert sum((scores[n] >= toxicity.THRESHOLD) == bool(n % 2) for n in range(160, 240)) > 72


def test_one_insult_anywhere_in_a_long_text_is_learnt(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    rows = []
    for n in range(900):
        text = draw.choices(words, k=900)
        if n % 2:
            text[draw.randrange(900)] = "vilest"  # an invented insult
        rows.append((n, " ".join(text)))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    learnt = spark.createDataFrame([(n, n % 2) for n in range(800)], "doc_id bigint, label int")
    scores = {row.doc_id: row.score for row in toxicity.scored(documents, toxicity.trained(documents, learnt)).collect()}
    assert sum((scores[n] >= toxicity.THRESHOLD) == bool(n % 2) for n in range(800, 900)) > 90


def test_toxicity_is_learnt_from_every_label(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", 150)
    draw = random.Random(6)
    words, insults = (["".join(draw.choices(letters, k=5)) for _ in range(n)] for letters, n in (("abcdefgh", 400), ("uvwxyz", 30)))
    rows = []
    for n in range(6400):
        text = draw.choices(words, k=10)
        if n % 2:  # invented insults: a common one, and others that few of the first texts have
            text[draw.randrange(10)] = insults[0] if n % 4 == 1 else draw.choice(insults)
        rows.append((n, " ".join(text)))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    learnt = spark.createDataFrame([(n, n % 2) for n in range(6000)], "doc_id bigint, label int")
    scores = {row.doc_id: row.score for row in toxicity.scored(documents, toxicity.trained(documents, learnt)).collect()}
    assert sum((scores[n] >= toxicity.THRESHOLD) == bool(n % 2) for n in range(6000, 6400)) > 360


def test_toxicity_learns_the_same_however_the_files_are_ordered(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", 20)
    # Made-up texts: a word of their own kind among common ones, the toxic ones in the files' second half.
    rows = [(n, " ".join(f"w{(n * k) % 97}" for k in range(1, 12)) + (f" vile{n % 40}" if n >= 600 else f" mild{n % 40}")) for n in range(1200)]
    labels = spark.createDataFrame([(n, int(n >= 600)) for n, _ in rows], "doc_id long, label int")
    models = [toxicity.trained(spark.createDataFrame(some, "doc_id long, text string").coalesce(parts), labels)
              for some, parts in ((rows, 2), (rows[::-1], 1))]
    assert all(np.allclose(one, other, atol=1e-5) for one, other in zip(*(model.rows() for model in models)))
    assert np.allclose(models[0].shifts, models[1].shifts, atol=0.02)
