"""Text operators against brute force, other encoders and hand-made odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from viewlog.llm import byte_bpe, chat, contamination, language, near_copies, personal_data, quality, sharding, toxicity, url_rules
from viewlog.llm.common import bounded_sample
from viewlog.sources.tables import read_table

ENGLISH = "the history of the town is that it was built on the river and the people of the valley came to it with their boats"
GERMAN = "die geschichte der stadt ist dass sie an dem fluss gebaut wurde und die leute aus dem tal mit ihren booten zu ihr kamen"


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Null, empty, blank, repeated, very long and unusual texts, with columns whose names operators use themselves."""
    rows = [None, "", " ", "\n\n", "a", "a  b \n c", ENGLISH, ENGLISH, "é🙂 ß", "7" * 30_000, "x y " * 9_000, "1.2.3.4 a@b.cc +1 (900) 555-2077"]
    table = [(n, text, "en" if n % 2 else None, float(n), "kept") for n, text in enumerate(rows)]
    return spark.createDataFrame(table, "doc_id long, text string, lang string, score double, spans string").repartition(3)


def test_bpe_equals_tiktoken_and_round_trips(odd_texts):
    ranks = byte_bpe.default_ranks()
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(odd_texts, ranks), ranks).collect()
    assert len(rows) == odd_texts.count()
    for row in rows:
        assert row["tokens"] == other.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_bpe_of_many_different_words_takes_bounded_memory():
    letters = random.Random(0)
    text = " ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(60_000))
    encoder = byte_bpe.Encoder(byte_bpe.default_ranks())
    tracemalloc.start()
    try:
        encoder.encode(pa.array([text]))
        assert tracemalloc.get_traced_memory()[1] < 75 * len(text)
    finally:
        tracemalloc.stop()


def test_language_of_held_out_documents(spark, medium):
    judged = language.document_languages(spark, medium).join(read_table(spark, medium, "documents").select("doc_id", "lang"), "doc_id")
    right, rows = judged.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right >= 0.97


def test_language_of_odd_texts(spark, odd_texts):
    labelled = spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), (None, "fr"), ("x", None)], "text string, lang string")
    model = language.fit(labelled)
    judged = odd_texts.select("text", language.identify(F.col("text"), model).alias("found")).collect()
    for row in judged:
        has_letter = any(c.isalpha() for c in row["text"] or "")
        assert (row["found"]["lang_pred"] == "und") == (not has_letter)
        assert 0 <= row["found"]["score"] <= 1
    kept = language.keep_identified(spark, odd_texts, "")
    assert kept.columns == odd_texts.columns and kept.where("score is null").count() == 0
    assert language.fit(labelled.where("false")).languages == []


@pytest.mark.parametrize("count", [2, 3, 5, 9])
def test_codewords_differ_and_split(count):
    code = language.codewords(count)
    assert len({tuple(row) for row in code}) == count
    assert all(len(set(column)) == 2 for column in code.T)


def test_toxicity_learns_a_pair_of_words(spark, odd_texts):
    texts = [("red apple", 0), ("blue apple", 1), ("red plum", 1), ("blue plum", 0)] * 40  # no single word tells
    model = toxicity.fit(spark.createDataFrame(texts, "text string, toxic int"))
    got = {r["text"]: r["predicted"] for r in toxicity.score(spark.createDataFrame(texts[:4], "text string, toxic int"), model).collect()}
    assert got == dict(texts[:4])
    scored = toxicity.score(odd_texts, model)
    assert scored.where("score between 0 and 1").count() == odd_texts.count()


def test_toxicity_finds_the_pair_among_many_words(spark):
    """Made-up texts: only two of over 3,000 words together decide the label."""
    dice = random.Random(1)

    def row():
        one, two = dice.choice(["red", "blue"]), dice.choice(["apple", "plum"])
        return " ".join([one, two, *(f"word{dice.randrange(3_000)}" for _ in range(20))]), int((one == "red") != (two == "apple"))

    train, test = [row() for _ in range(1_200)], [row() for _ in range(200)]
    model = toxicity.fit(spark.createDataFrame(train, "text string, toxic int"))
    judged = toxicity.score(spark.createDataFrame(test, "text string, toxic int"), model).collect()
    assert sum(r["predicted"] == r["toxic"] for r in judged) >= 0.97 * len(judged)
    for r in judged[:50]:  # the score is a plain sum over words and pairs
        own = [model.column[t] for t in toxicity.terms(r["text"]) if t in model.column]
        pairs = sum(float(model.vectors[a] @ model.vectors[b]) for a, b in combinations(own, 2))
        assert abs(r["score"] - 1 / (1 + math.exp(-model.bias - sum(map(float, model.weights[own])) - pairs))) < 1e-3


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered, seen, again = Counter(runs), set(), set(), 0
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered.update(range(i, i + 8))
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)


def test_quality_counts_equal_brute_force(spark, small, odd_texts):
    both = read_table(spark, small, "documents").select("doc_id", "text", "lang").union(odd_texts.select(F.col("doc_id") + 10**6, "text", "lang"))
    texts = {r["doc_id"]: r["text"] for r in both.collect()}
    measured = quality.measure(both)
    for r in quality.judge(measured, quality.references(measured)).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == _plain_counts(texts[r["doc_id"]])
        assert r["kept"] is not None and not (r["kept"] and r["base_failed"])


CYRILLIC = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувшжыз")


@pytest.mark.parametrize("alphabet", [{}, CYRILLIC], ids=["latin", "cyrillic"])
def test_quality_drops_word_lists_and_symbol_junk(spark, tmp_path, alphabet):
    """All texts are made up: sentences, the same words as lists without common words, and words with symbols behind them."""
    dice = random.Random(5)
    common = ("the", "of", "and", "to", "in", "is", "that", "with")
    rare = ["".join(dice.choices("etaoinshrdlu", k=dice.randint(3, 9))) for _ in range(400)]

    def sentence(words):
        return " ".join(dice.choice(common if dice.random() < 0.35 else rare) for _ in range(words)).capitalize() + "."

    clean = [" ".join(sentence(dice.randint(6, 14)) for _ in range(dice.randint(8, 80))) for _ in range(600)]
    lists = [" | ".join(dice.choices(rare, k=dice.randint(60, 500))) for _ in range(25)]
    symbols = [" ".join(w + dice.choice(("###", "$$$", "%%%", "")) for w in text.split()) for text in clean[:25]]
    rows = [(n, text.lower().translate(alphabet) if alphabet else text, "xx") for n, text in enumerate(clean + lists + symbols)]
    few = [(1_000 + n, f"{text} | 12 |", "yy" if n % 2 else None) for n, text in enumerate(lists[:20])]  # no reference: kept
    spark.createDataFrame(rows + few, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    kept = {r["doc_id"] for r in quality.document_quality(spark, str(tmp_path)).where("kept").collect()}
    assert not kept & set(range(600, 650)) and len(kept & set(range(600))) >= 0.98 * 600 and len(kept & set(range(1_000, 1_020))) == 20


def test_quality_agrees_with_labels(spark, medium):
    judged = quality.document_quality(spark, medium).where("not base_failed and strangeness is not null").join(read_table(spark, medium, "labels"), "doc_id")
    share = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[0] <= 0.1 and share[1] >= 0.98


def test_benchmark_passages_with_replaced_words(spark):
    words = [f"w{n}" for n in range(30)]
    changed = [("other" if n in (4, 13, 22) else word) for n, word in enumerate(words)]
    rows = [(1, "before " + " ".join(words) + " after"), (2, "x y " + " ".join(changed).upper()), (3, " ".join(words[::-1])), (4, None), (5, "w1 w2"), (6, "")]
    found = contamination.find(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(words)), (8, None)], "item_id long, text string"))
    assert {r["doc_id"]: (r["item_ids"], r["matched_words"]) for r in found.collect()} == {1: ([7], 30), 2: ([7], 27)}


def test_shards_are_near_equal_and_gapless(spark, medium, odd_texts):
    rows = sharding.document_shards(spark, medium).collect()
    sizes, slots = Counter(), {}
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(sizes) == 16 and max(sizes.values()) < 1.1 * sum(sizes.values()) / 16
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    same = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(10).cast("long").alias("size"), F.lit(5).cast("long").alias("text_crc32"))
    assert len({r["shard"] for r in sharding.assign_shards(same).collect()}) == 16  # one group of equal texts is spread
    assert sharding.assign_shards(same.where("false")).count() == 0


def test_equal_texts_share_a_shard(spark):
    """Groups of 0.1 to 5 % of all rows stay whole, and columns named as the operator's own ones pass through."""
    groups = {1: 40, 2: 200, 3: 400, 4: 800, 5: 1200, 6: 2000, (1 << 32) - 1: 2000, 0: 1000}
    rows = [(n, 100, n * 2_654_435_761 % (1 << 32), n) for n in range(40_000 - sum(groups.values()))]
    for group, size in groups.items():
        rows += [(len(rows) + n, 100, group, n) for n in range(size)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, size long, text_crc32 long, _key long"))
    found = placed.collect()
    assert sorted((r["doc_id"], r["_key"]) for r in found) == [(doc_id, key) for doc_id, _, _, key in rows]
    for group in groups:
        assert len({r["shard"] for r in found if r["text_crc32"] == group}) == 1
    shards = Counter(r["shard"] for r in found)
    assert len(shards) == 16 and max(shards.values()) < 1.1 * 2500 and min(shards.values()) > 0.9 * 2500
    assert len({(r["shard"], r["slot"]) for r in found}) == len(rows) and all(r["slot"] < shards[r["shard"]] for r in found)


def test_numerals_are_no_letters():
    assert not any(len(language.trigrams(text)) for text in ("½ ² ① Ⅷ", "12_3", "٣", None, "")) and len(language.trigrams("½a"))


def test_letters_of_a_long_text_are_found_quickly():
    started = time.process_time()
    assert len(language.trigrams("the quick brown fox " * 50_000)) == 20 * 50_000 - 1
    assert time.process_time() - started < 0.5



def test_url_cascade_is_exact(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = url_rules.build_cascade(keys.where("hash(key) % 10 = 0"), keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(F.col("key")) != (F.expr("hash(key) % 10 = 0"))).count() == 0


def test_url_rules(spark):
    urls = {None: (None, "allow"), "no scheme": (None, "allow"), "http://A.Example.NET/en/x?y": ("example.net/en/", "allow"), "http://a.net/q": ("net/", "block"), "http://x.org/fr/": ("org/fr/", "allow"), "http://www.spam-farm.org/": (None, "block"), "http://x.net": (None, "allow")}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.judge(pages, url_rules.RULES, url_rules.BLOCKED_SITES).collect()} == urls


def test_personal_data_spans_and_redaction(spark, odd_texts):
    row = personal_data.search(odd_texts).where("doc_id = 11")
    assert row.select(personal_data.listed(F.col("base"))).first()[0] == "ip:0:7,email:8:14,phone:15:32"
    cleaned = personal_data.redact_documents(spark, odd_texts, "")
    assert cleaned.columns == odd_texts.columns and cleaned.count() == odd_texts.count()
    assert cleaned.where("doc_id = 11").first()["text"] == "[IP] [EMAIL] [PHONE]"
    assert cleaned.where("doc_id = 6").first()["text"] == ENGLISH


def test_near_copies_equal_brute_force(spark, small, odd_texts, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 2)  # so that groups span several blocks
    base = [f"w{n}" for n in range(60)]
    made = [(10**6 + n, " ".join(base[:n] + ["new"] + base[n + 1 :])) for n in range(0, 60, 7)]
    rows = [tuple(r) for r in read_table(spark, small, "documents").select("doc_id", "text").collect()]
    rows += made + [(2 * 10**6 + r["doc_id"], r["text"]) for r in odd_texts.collect()]
    sets = {d: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1 if w else 0))} for d, t in rows for w in [(t or "").split()]}
    links = {d: [e for e in sets if e != d and sets[d] and len(sets[d] & sets[e]) >= 0.8 * len(sets[d] | sets[e])] for d in sets}
    found = {r["doc_id"]: r for r in near_copies.classify(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {d: r["n_links"] for d, r in found.items()} == {d: len(others) for d, others in links.items()}
    assert all(found[d]["class_id"] == found[e]["class_id"] for d in links for e in links[d])


def test_chat_roles_and_blocks(spark, monkeypatch):
    turns = [("c", n, None if n in (3, 8) else ("Human", "Bot")[n % 2], f"line {n}") for n in range(12)]
    turns += [("d", 0, "nobody", "User: hello"), ("d", 1, "", "Assistant: hi"), (None, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")
    whole = {(r["conv_id"], r["line"]): (r["role"], r["text"]) for r in chat.parse(table).collect()}
    assert [whole["c", n][0] for n in range(12)] == ["user", "assistant"] * 6
    assert whole["d", 0] == ("user", "hello") and whole["d", 1] == ("assistant", "hi") and len(whole) == len(turns)
    monkeypatch.setattr(chat, "BLOCK", 3)
    assert {(r["conv_id"], r["line"]): (r["role"], r["text"]) for r in chat.parse(table).collect()} == whole


def test_chat_transcript_in_one_text(spark):
    """The talk is made up for the test."""
    talk = "\n\nUser: hello\nthere\n\n**Assistant**: hi\r\n[user]:\nBot: note: done"
    table = spark.createDataFrame([("c", 1, "user", "bye"), ("c", 0, None, talk), ("c", 0, None, talk)], "conv_id string, turn int, role string, text string")
    once = [("user", "hello\nthere\n"), ("assistant", "hi"), ("user", ""), ("assistant", "note: done")]
    rows = chat.parse(table).orderBy("line").collect()
    assert [(r["role"], r["text"]) for r in rows] == once + once + [("user", "bye")]
    assert [r["line"] for r in rows] == list(range(9))


def test_chat_leaves_ordinary_texts_whole(spark):
    """The turns are made up for the test: colons in plain language are no change of speaker."""
    turns = [("user", "Which is right?\na: the first one\nb: the second one"), ("assistant", "Answer: 42"), ("user", "Context: my cat is ill."), ("assistant", "I see.\nQ: how old?\nA: tell me")]
    table = spark.createDataFrame([(1, n, role, text) for n, (role, text) in enumerate(turns * 5)], "conv_id int, turn int, role string, text string")
    assert [(r["role"], r["text"]) for r in chat.parse(table).orderBy("line").collect()] == turns * 5


def test_chat_roles_are_the_best_of_all_paths(spark):
    """Every path through short conversations is scored.  The turns are made up for the test."""
    draw = random.Random(3)
    texts = ["hi", "why?", "x" * 60, "y\n" * 150, "Answer: no", "Human: yes", "System: on"]
    turns = [(c, n, draw.choice(["user", "assistant", "system", None, "?"]), draw.choice(texts)) for c in range(40) for n in range(draw.randint(1, 6))]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    lines = chat._numbered(chat._turns(table, "conv_id", "turn", "role", "text"))
    model, seen, found = chat.fit(lines), {}, {}
    for r in lines.orderBy("conv_id", "line").collect():
        seen.setdefault(r["conv_id"], []).append((r["marker"] * 4 + r["hint"]) * chat.SHAPES + r["shape"])
    for r in chat.parse(table).orderBy("conv_id", "line").collect():
        found.setdefault(r["conv_id"], []).append(chat.ROLES.index(r["role"]))

    def score(path, codes):
        moves = sum(model.move[a][b] for a, b in zip(path, path[1:]))
        return model.start[path[0]] + moves + sum(model.seen[role][code] for role, code in zip(path, codes))

    assert found.keys() == seen.keys()
    for conversation, codes in seen.items():
        best = max(score(path, codes) for path in product(range(3), repeat=len(codes)))
        assert math.isclose(score(found[conversation], codes), best)


def test_bounded_sample_of_any_share(spark):
    """The share may be far below one in a million."""
    ids = spark.range(0, 4_000_000, numPartitions=4)
    assert 0 < bounded_sample(ids, 40, "id").count() < 120
    assert bounded_sample(ids.where("id < 30"), 40, "id").count() == 30


def test_stages_with_null_and_repeated_ids(spark, small):
    """Copies go, but no row goes because another one has the same id or none."""
    one, two = " ".join(f"one{n}" for n in range(50)), " ".join(f"two{n}" for n in range(50))
    item = read_table(spark, small, "benchmark").where("text is not null").first()["text"]
    rows = [(1, one, "x"), (1, one, "x"), (1, two, "x"), (2, one, "x"), (None, two, "x"), (None, "three", "x"), (2, item, "x"), (2, "four", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _row string")
    kept = near_copies.keep_one_of_each(spark, table, small)
    assert kept.columns == table.columns and sorted(r["text"] for r in kept.collect()) == sorted({text for _, text, _ in rows})
    clean = contamination.drop_contaminated(spark, table, small)
    assert clean.columns == table.columns and clean.count() == len(rows) - 1 and clean.where(F.col("text") == item).count() == 0


def _plain_spans(text):
    """Personal data by the plain patterns, as ``kind:start:end``."""
    found = []
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + n % 2), 10)) for n, c in enumerate(reversed(d))) % 10 == 0
    checks = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(part) <= 255 for part in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    for order, (kind, pattern, valid) in enumerate(checks):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if valid(m.group())]
    return ",".join(name for _, _, name in sorted(found))


def test_personal_data_equals_plain_patterns(spark, medium):
    made = ["a@b.cc_x@d.ee.+y@z.w@q.r", "1.2.3.4.5.6.7.8 01.2.3.256 999.1.1.1.1", "🙂 +1 (900) 555-2077 +12 4111-1111 1111 1111", "x@y a.@b.c. @c.d", "+1 2 3.4.5.6@7.8"]
    rows = [r["text"] for r in read_table(spark, medium, "documents").select("text").collect()] + made
    table = personal_data.search(spark.createDataFrame([(text,) for text in rows], "text string"))
    for row in table.select("text", personal_data.listed(F.col("base")).alias("found")).collect():
        assert row["found"] == _plain_spans(row["text"] or "")


OPERATORS = {
    "documents": [
        language.document_languages,
        personal_data.document_personal_data,
        quality.document_quality,
        sharding.document_shards,
        toxicity.document_toxicity,
        byte_bpe.document_tokens,
        near_copies.document_classes,
    ],
    "pages": [url_rules.page_verdicts],
    "conversations": [chat.formatted_conversations],
}


@pytest.fixture(scope="module")
def empty_tables(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "pages", "benchmark", "labels", "conversations"):
        read_table(spark, small, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(("table", "job"), [(table, job) for table, jobs in OPERATORS.items() for job in jobs])
def test_one_result_per_row_of_odd_and_empty_tables(spark, odd, empty_tables, table, job):
    assert job(spark, odd).count() == read_table(spark, odd, table).count()
    assert job(spark, empty_tables).count() == 0
