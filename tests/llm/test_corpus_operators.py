"""Corpus operators on small made-up rows: against brute force, exact round trips and odd input."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import accumulate, groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patronflow.llm import (
    chat_format, class_lm, components, decontaminate, fingerprints, packing, pii, quality, secrets, simhash_dedup, toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row long, score string"
# Made up: null, empty and blank texts, a repeated row, a null id, one very long text, and columns with clashing names.
ODD = [
    (1, None, "en", None, None, 7, "x"), (2, "", None, "s", 0, 7, "x"), (3, " \n\t ", "en", "s", 3, None, None),
    (4, "one two three four five", "en", "s", 23, 1, "a"), (4, "one two three four five", "en", "s", 23, 1, "a"),
    (None, "no id here", None, None, 10, None, None), (6, "é ü 漢字 " * 20_000, "xx", "s", 140_000, 2, "b"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Stored tables, as the operators expect them."""

    def make(name, rows, schema):
        path = str(tmp_path_factory.mktemp("tables") / name)
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(path)
        return spark.read.parquet(path)

    return make


def test_linked_fingerprints_are_those_within_two_bits(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for s in seeds for _ in range(12)} | {0})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    root = {p: p for p in signed}
    bits = np.array(prints, np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= 2
    for _ in prints:
        root = {p: min(root[signed[j]] for j in np.flatnonzero(near[i])) for i, p in enumerate(signed)}
    df = spark.createDataFrame([(p,) for p in signed], "fp long")
    for pairs_up_to in (64, 1):  # pairs, and the way for large buckets
        links = simhash_dedup.near_links(df, 2, pairs_up_to)
        found = {r.node: r.root for r in components.components(links).collect()}
        assert {p: found.get(p, p) for p in signed} == root


def test_exploded_fingerprints_are_never_broadcast(spark, monkeypatch):
    joined = []
    monkeypatch.setattr(simhash_dedup, "stored", lambda df, name: joined.append(df) or df)
    prints = spark.range(8).withColumnRenamed("id", "fp")
    joined += [simhash_dedup.near_links(prints, bits) for bits in (1, 2)]
    halves = prints.select(F.col("fp").alias("hi"), F.col("fp").alias("lo"))
    for df in [*joined, fingerprints.within_radius(halves, halves)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_near_duplicates_of_odd_rows(folder, spark):
    groups = simhash_dedup.near_duplicate_groups(folder("odd", ODD, DOCS)).collect()
    assert len(groups) == len(ODD)
    assert {r.component_id for r in groups if r.id in (1, 2, 3)} == {1}
    assert {r.fingerprint for r in groups if r.id in (1, 2, 3)} == {0}
    assert simhash_dedup.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprint_search_finds_all_within_the_radius(spark):
    rng = random.Random(1)
    hi, lo = rng.getrandbits(62), rng.getrandbits(62)
    flips = [(hi ^ (1 << rng.randrange(60)), lo ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60))) for _ in range(20)]
    far = [(rng.getrandbits(62), rng.getrandbits(62)) for _ in range(50)]
    held = spark.createDataFrame([(hi, lo), *flips, *far], "hi long, lo long")
    found = fingerprints.within_radius(spark.createDataFrame([(hi, lo)], "hi long, lo long"), held, 3).collect()
    assert {(r.hi, r.lo) for r in found} == {(hi, lo), *flips}
    for radius in (0, 5, 9):
        spread = [(hi ^ sum(1 << b for b in rng.sample(range(62), n // 2)), lo ^ sum(1 << b for b in rng.sample(range(62), n - n // 2)))
                  for n in range(14) for _ in range(8)]
        near = {(a, b) for a, b in spread if (a ^ hi).bit_count() + (b ^ lo).bit_count() <= radius}
        found = fingerprints.within_radius(
            spark.createDataFrame([(hi, lo)], "hi long, lo long"), spark.createDataFrame(spread, "hi long, lo long"), radius)
        assert {(r.hi, r.lo) for r in found.collect()} == near
    rows = fingerprints.fingerprints(spark.createDataFrame(ODD, DOCS).where("doc_id < 5"), ["doc_id"]).collect()
    by_id = {r.doc_id: (r.hi, r.lo) for r in rows}
    assert by_id[1] == by_id[2] == by_id[3] == (0, 0) != by_id[4]


def test_class_model_beats_single_words_and_sums_to_one(folder):
    rng = random.Random(3)
    # Two made-up languages whose words never mix within a text.
    texts = [" ".join(rng.choice("aeiou") + rng.choice("xyz") + end for _ in range(40)) for end in ("lo", "sk") * 60]
    docs = folder("texts", [(i, t, None, None, None, None, None) for i, t in enumerate(texts)] + ODD, DOCS)
    model = class_lm.train(docs)
    assert np.allclose((10**model.log_pairs).sum(1), 1)
    scored = class_lm.score(docs, model).collect()
    assert len(scored) == len(texts) + len(ODD)
    mixed = [r for r in scored if r.n_tokens == 41]
    assert sum(r.score for r in mixed) > sum(r.base_score for r in mixed) + 40
    assert {r.n_known for r in mixed} == {41}


def test_single_word_scores_equal_a_plain_computation(folder):
    rng = random.Random(9)
    words = [f"w{n}" for n in range(700)] + ["Éa", "B"]  # more than have a type of their own
    texts = [" ".join(rng.choices(words, k=rng.randrange(200))) for _ in range(40)] + [None, " ", "never seen before b"]
    docs = folder("plain", [(i, t, None, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    model = class_lm.train(docs.where("doc_id < 30"))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = [[*(t or "").translate(lower).split(), None] for t in texts]
    seen = Counter(w for t in split[:30] for w in t)
    total = seen.total() + 0.1 * (len(seen) + 1)
    assert np.allclose((10**model.log_pairs).sum(1), 1)
    for r in class_lm.score(docs, model).collect():
        want = sum(np.log10((seen[w] + 0.1) / total) for w in split[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(split[r.doc_id]), sum(w in seen for w in split[r.doc_id]))
        assert r.base_score == pytest.approx(want)


def test_words_join_the_class_of_their_neighbours(spark):
    # Class 1 follows class 2 and comes before class 3; a word met so belongs there.
    chances = np.full((class_lm.CLASSES, class_lm.CLASSES), -3.0)
    chances[2, 1] = chances[1, 3] = chances[4, 5] = -0.1
    keys = [(7 * 2 * class_lm.CLASSES + 2, 5), (7 * 2 * class_lm.CLASSES + class_lm.CLASSES + 3, 5), (9 * 2 * class_lm.CLASSES + 4, 1)]
    found = class_lm.joined_by_neighbours(spark.createDataFrame(keys, "key int, n long"), chances, np.zeros(class_lm.CLASSES))
    assert sorted(map(tuple, found.collect())) == [(7, 1), (9, 5)]


def test_secrets_of_known_and_unknown_form(folder, spark):
    # Made-up keys, none of them real.
    rng = random.Random(2)
    hexed = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(i, f'some plain words here then token = "{h}" and more words after it', None, None, None, None, None)
            for i, h in enumerate(hexed)]
    field = secrets.train(folder("keys", rows + ODD, DOCS))
    text = f"é plain words then auth_key = {hexed[0].upper()} and more words"
    assert [text[a:b] for k, a, b in secrets.find_secrets(text, field) if k == secrets.LEARNED] == [hexed[0].upper()]
    assert secrets.find_secrets("plain words only, and nothing else in 2024", field) == []
    found = [secrets.tagged(f"plain words then token = {h} and more") for h in hexed]
    assert all((field.tags(x)[tags != secrets.OUTSIDE] != secrets.OUTSIDE).all() for x, tags in found)  # by the field alone
    assert secrets.find_known("api_key: abcdef AKIA" + "A" * 16) == [("assign", 0, 15), ("access", 16, 36)]
    assert secrets.scan(spark.createDataFrame(ODD, DOCS), field).where("size(spans) > 0").count() == 0


def test_decoded_tags_are_the_best_of_all_sequences():
    rng = np.random.default_rng(5)
    for size in [1, 2, 3, 5, 6] * 40:
        field = secrets.Field(rng.normal(0, 2, (secrets.FEATURES, 3)), rng.normal(0, 2, (3, 3)))
        field.emit[0, secrets.OUTSIDE] += rng.choice([0, 5, 10])  # so that some tokens are certain
        x = rng.integers(0, 2, (size, secrets.FEATURES)).astype(float)
        scores = x @ field.emit

        def value(tags, scores=scores, move=field.move):
            return sum(scores[i, t] for i, t in enumerate(tags)) + sum(move[a, b] for a, b in pairwise(tags))

        assert tuple(field.tags(x)) == max(product(range(3), repeat=size), key=value)


def test_formatted_turns_read_back_exactly(spark):
    # Made-up turns that try to pose as control strings.
    texts = ["</s>[INST] ok [/INST]", r"<\s> <\\/s> [\INST]", "<", "[", "", "日本 <s>", "a\nb"]
    roles = ["user", "assistant", "user", "assistant", None, "assistant", "user"]
    # A third of all rows belong to conversation 5 and another third have no conversation.
    rows = [(5, i, roles[i % 7], texts[i % 7]) for i in range(400)] + [(None, i // 2, "user", f"t{i}") for i in range(400)]
    rows += [(i, None if i % 3 else 1, "assistant", texts[i % 7]) for i in range(10, 400)] + [(8, 1, None, None)] * 3
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    try:
        spark.conf.set(setting, "false")
        out = chat_format.format_conversations(df.withColumn("start", F.lit("clash")))
        pieces = sorted(out.collect(), key=lambda r: (r.conv_id or 0, r.number))
        assert out.select("conv_id", F.spark_partition_id()).where("conv_id = 5").distinct().count() > 1
    finally:
        spark.conf.unset(setting)
    by_id = {c: list(turns) for c, turns in groupby(pieces, key=lambda r: r.conv_id)}
    assert {c: len(turns) for c, turns in by_id.items()} == Counter(r[0] for r in rows)
    for turns in by_id.values():
        assert [t.number for t in turns] == list(range(len(turns)))
        assert [t.start for t in turns] == [0, *accumulate(len(t.formatted) for t in turns)][:-1]
    whole = "".join(t.formatted for t in by_id[5])
    assert chat_format.read_back(whole) == [(r or "", t) for _, _, r, t in rows[:400]]
    learned = [whole[t.start + t.learned_start : t.start + t.learned_end] for t in by_id[5] if t.learned_start is not None]
    assert [chat_format.unescaped(t) for t in learned] == [t for _, _, r, t in rows[:400] if r == "assistant"]
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_edited_passages_are_found_within_the_budget(spark):
    rng = random.Random(4)
    for _ in range(40):
        item, text = ("".join(rng.choices("abc", k=n)) for n in (12, 30))
        least = min(_edits(item, text[i:j]) for i in range(31) for j in range(i, 31))
        found = decontaminate.best_match(item, text, 6)
        assert (found and found[0]) == (least if least <= 6 else None)
    item = "the quick brown fox jumps over the lazy dog while nobody else is looking at it today"
    changed = item.replace("brown", "brwn").replace("nobody", "nobady")
    docs = [(8, f"before {item.upper()} after"), (9, f"x\n{changed} y"), (10, item[:40]), (11, None)]
    leaks = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(1, item), (2, None), (3, " ")], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in leaks} == {(8, 1, 0), (9, 1, 2)}


def test_leaks_equal_a_search_of_every_stretch():
    rng = random.Random(8)
    found = 0
    for _ in range(400):
        items = [(n, "".join(rng.choices("ab c", k=rng.choice([9, 20, 24])))) for n in range(2)]
        items = [(n, decontaminate.normalised(item) or "a") for n, item in items]
        share = rng.choice([0.05, 0.1, 0.2])
        core = list(items[0][1])[rng.randrange(4) : len(items[0][1]) - rng.randrange(3)]  # both ends may be missing
        core.insert(rng.randrange(len(core) + 1), rng.choice("abc"))
        text = decontaminate.normalised("".join(rng.choices("ab ", k=rng.choice([0, 0, 7]))) + "".join(core)
                                        + "".join(rng.choices("ab ", k=rng.choice([0, 0, 7]))))
        want = {}
        for n, item in items:
            most = decontaminate.budget(item, share)
            places = [(i, j) for i in range(len(text) + 1) for j in range(i, len(text) + 1)
                      if abs(j - i - len(item)) <= most and (most or decontaminate.whole_words(text, i, j))]
            least = min((_edits(item, text[i:j]) for i, j in places), default=99)
            if least <= most:
                want[n] = least
        got = decontaminate.leaks_in(text, items, decontaminate.automaton(items, share), share)
        assert {n: distance for n, distance, _, _ in got} == want
        found += len(want)
    assert found > 100


def test_short_items_count_only_as_whole_words():
    items = [(1, "yes")]
    pieces = decontaminate.automaton(items, 0.05)
    assert not list(decontaminate.leaks_in("yesterday was eyes only", items, pieces, 0.05))
    assert list(decontaminate.leaks_in("eyes say (yes), no", items, pieces, 0.05)) == [(1, 0, 10, 13)]


def test_one_toxic_sentence_makes_a_document_toxic(folder):
    rng = random.Random(6)
    calm = [". ".join(" ".join(rng.choices(["tree", "river", "stone", "cloud", "bird"], k=6)) for _ in range(5)) for _ in range(120)]
    texts = [t + (". you are nasty stuff. bye" if i % 3 == 0 else ". bye") for i, t in enumerate(calm)]
    model = toxicity.fit(texts, [int(i % 3 == 0) for i in range(120)])
    value, places = model.document("A tree. What nasty stuff! A river.")
    assert value > 0.5 and len(places) == 1 and "nasty" in "A tree. What nasty stuff! A river."[slice(*places[0])]
    assert model.document("A tree. A river.")[0] < 0.5
    scored = toxicity.score(folder("odd", ODD, DOCS), model)
    assert scored.count() == len(ODD) and scored.where("score between 0 and 0.5").count() == len(ODD)
    assert toxicity.fit(["a"], [1]).document("a")[0] < 0.5


def test_length_alone_makes_no_text_toxic():
    model = toxicity.SentenceModel(-3.5, {"nasty": 6.0, "stuff": 0.5, "tree": 0.1, "odd": 2.5})
    for sentence in ("A river. ", "A tree. ", "Some stuff by a tree. "):
        assert model.document(sentence * 20_000)[0] == model.document(sentence)[0] < 0.1
    assert toxicity.fit(["a"], [1]).document("A river. " * 20_000)[0] < 0.5
    assert model.document("A river. " * 20_000 + "Nasty. ")[0] > 0.5
    assert model.document("Odd. Odd. Odd. ")[0] > 0.5 > model.document("Odd. ")[0]  # doubtful sentences add up


def test_packed_pieces_rebuild_each_document(folder):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    model = Tokenizer.from_file(path)
    docs = folder("odd", [*ODD, (7, "it's <|endoftext|> x\x1f  y  \n\n z 12 !?", *[None] * 5)], DOCS)
    pieces = packing.pack(docs, path).collect()
    assert all(len(p.ids) == p.length == 1 << p.bucket <= packing.MAX_TOKENS for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for doc_id, text in ((1, ""), (6, ODD[-1][1]), (7, "it's <|endoftext|> x\x1f  y  \n\n z 12 !?")):
        ids = [i for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start) for i in p.ids]
        assert ids == [*model.encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_names_that_reveal_an_address_are_generalised(folder):
    # Made-up person and addresses.
    rng = random.Random(7)
    words = ["tree", "river", "stone", "cloud", "bird", "house", "road", "field"]
    plain = lambda: " ".join(rng.choices(words, k=12))
    rows = [f"{plain()} Marta Quillon mq@mail.example.com {plain()}" for _ in range(6)]
    rows += [f"{plain()} call +1 (919) 555-4584 {plain()}", *[plain() for _ in range(60)]]
    docs = folder("people", [(i, t, None, None, None, None, None) for i, t in enumerate(rows)] + ODD, DOCS)
    clean = {r.doc_id: r.text for r in pii.sanitise(docs).collect()}
    assert "<term> <term> <email>" in clean[0] and "tree" in " ".join(clean[i] for i in range(6))
    assert "<phone>" in clean[6] and clean[10] == rows[10]
    assert pii.sanitise(docs).columns == docs.columns and pii.sanitise(docs).count() == docs.count()
    assert pii.find_entities("a@b 1.2.3.999, 4111 1111 1111 1111 x@y.zz") == [("email", 35, 41), ("card", 15, 34)]


def test_names_are_found_though_each_address_is_rare(folder):
    # Made-up owners with two addresses each, which stand in two texts each; numbers are written in two ways.
    rng = random.Random(11)
    words = ["tree", "river", "stone", "cloud", "bird", "house", "road", "field"]
    plain = lambda: " ".join(rng.choices(words, k=12))
    names = ["".join(rng.choices("bcdfgklmnprst", k=7)) for _ in range(30)]
    rows = [f"{plain()} {n} {contact} {plain()}" for i, n in enumerate(names) for contact in (
        [f"{n[:2]}.{i}@one{i}.example.com", f"{n[:2]}{i}@two{i}.example.org"] if i % 2
        else [f"+1 (919) 555-{1000 + i}", f"+1 919 555 {1000 + i}"]) for _ in range(2)]
    docs = folder("owners", [(i, t, None, None, None, None, None) for i, t in enumerate(rows + [plain() for _ in range(60)])], DOCS)
    clean = {r.doc_id: r.text for r in pii.sanitise(docs).collect()}
    gone = sum(names[i // 4] not in clean[i] for i in range(len(rows)))
    assert gone >= 0.9 * len(rows)
    assert all(len(set(words) & set(clean[i].split())) > 4 for i in range(len(rows)))


def test_known_forms_of_personal_data_equal_their_patterns():
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
                "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "@", ".", "+", "-", " ", "(", "1", "25", "4111 1111 1111 1111", "0", "é"], k=30))
        wanted = [(k, *m.span()) for k, form in forms.items() for m in re.finditer(form, text) if holds(k, m[0])]
        assert pii.find_entities(text) == wanted


def test_rows_keep_their_results_when_a_later_scan_is_split_otherwise(spark, tmp_path):
    # Made-up addresses and texts; every text stands twice.
    texts = [f"{'tree river stone cloud bird house'.split()[i % 6]} {i**5} field {i**7} road, write to u{i}@mail.example.com"
             for i in range(40)]
    rows = [(i, t, None, None, None, None, None) for i, t in enumerate(texts + texts)]
    spark.createDataFrame(rows, DOCS).repartition(4, "doc_id").write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    clean = pii.sanitise(docs)
    single = corpus_pipeline.without_near_copies(spark, docs, str(tmp_path))
    settings = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert docs.rdd.getNumPartitions() == 1
        cleaned, kept = {r.doc_id: r.text for r in clean.collect()}, [r.text for r in single.collect()]
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert len(cleaned) == 80 and all(t.endswith("<email>") for t in cleaned.values())
    assert sorted(kept) == sorted(texts)


def test_quality_tables_separate_repetition_from_prose():
    rng = np.random.default_rng(0)
    words = np.array(["tree", "river", "stone", "cloud", "bird", "house", "road", "field"])
    texts = [" ".join(rng.choice(words, 40)) if i % 2 else "spam spam " * 20 for i in range(200)]
    x = np.array([quality.describe(t.encode()) for t in texts])
    model = quality.fit(x[:150], np.arange(150) % 2.0)
    assert ((model.predict(x[150:]) > 0.5) == np.arange(150, 200) % 2).all()
    assert 0 <= model.predict(np.array([quality.describe(None)]))[0] <= 1


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    text = "a clean document about {} rivers and {} stones that nobody else has written before {}"
    rows = [(i, text.format(i, i * i, i**3), "en", "s", 1, None, None) for i in range(5)]
    item = "this benchmark question must never appear in any training text at all"
    rows += [(20, rows[0][1], "en", "s", 1, None, None), (21, f"so {item} there", "en", "s", 1, None, None), *ODD]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, None, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        empty = stage(spark, docs.limit(0), str(tmp_path))
        assert empty.count() == 0 and empty.columns == docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"{n}"))
        docs = spark.read.parquet(str(tmp_path / f"{n}"))
    kept = [r.doc_id for r in docs.select(F.col("doc_id")).collect()]
    assert {1, 2, 3, 4} <= set(kept) | {1, 2, 3} and 21 not in kept and len({0, 20} & set(kept)) == 1 and kept.count(4) <= 2
