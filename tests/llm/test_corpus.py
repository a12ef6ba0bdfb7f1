"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import chat_format, exact_dedup, language_id, mixing, near_dup, packing, sharding, token_file, toxicity, vector_search
from tidemark.llm.tokens import encoder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = (os.path.join(TOKENIZERS, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
DOC = "doc_id long, text string, source string, taken string"
ODD = [(1, None, "b", "x"), (2, "", "a", "x"), (3, "one", None, "x"), (4, "one two  three\n\n four", "a", "x"),
       (5, "one two  three\n\n four", "a", "x"), (5, "one two  three\n\n four", "a", "x"), (6, "w " * 5000, "b", "x"),
       (7, " \t\n", "b", None), (None, "one two", "c", "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOC)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_cached_segments_give_the_tokenizers_own_ids(path):
    texts = ["", None, "  a  b \n c", "foo\n\n bar", " x", "x  ", "a　 b", "'s don't <|endoftext|>", "ΣΑΣ é", "a  b"]
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    ids, begins = encoder(path, 2).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[begins[i]:begins[i + 1]].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 2]


def test_exact_copies_keep_the_largest_id_even_if_all_keys_collide(odd):
    from pyspark.sql import functions as F
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(odd, key=lambda t: F.length(t) * 0).collect()}
    assert got[4] == (5, 3, False) and got[5] == (5, 3, True) and got[1] == (2, 2, False) and got[None] == (None, 1, True)
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 5, 6, 7]


def test_mix_reaches_targets_and_repeats_short_sources(spark, odd):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, "w " * rng.randint(0, 40), "abc"[min(2, i % 10)], "x") for i in range(300)], DOC)
    plan = mixing.mixing_plan(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    by = plan.groupby("source").agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by["size"] == by.source_size).all() and (abs(by.taken - by.target) <= 1).all() and (plan.taken <= 3 * plan["size"]).all()
    assert abs(by.target.sum() - by["size"].sum()) < 1e-6
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == plan.taken.sum()
    assert mixing.mixing_plan(odd).count() == len(ODD)


def test_shards_fit_their_limit_even_with_repeated_rows(spark):
    rows = spark.createDataFrame([(i if i < 200 else 7, 10) for i in range(300)], "doc_id long, n_bytes long")
    got = sharding.assign_shards(rows, ["doc_id"], "n_bytes", 200).toPandas()
    sizes = got.groupby("shard").n_bytes.sum()
    assert len(got) == 300 and sizes.max() <= 200
    assert (got.groupby("shard").shard_size.first() == sizes).all()


def test_documents_come_back_from_their_shards(spark, tmp_path):
    rows = spark.createDataFrame([(i, "x" * (i % 40), None) for i in range(300)], "doc_id long, text string, lang string")
    for limit in (1_000, 1_000_000):
        path = str(tmp_path / str(limit))
        placed = sharding.assign_shards(rows.selectExpr("*", "length(text) n"), ["doc_id"], "n", limit).drop("shard_size")
        sharding.write_shards(placed, path)
        assert sorted(map(str, sharding.read_shards(spark, path, placed.schema).select(*placed.columns).collect())) == sorted(map(str, placed.collect()))


def test_near_copies_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(2):
        base = [rng.choice(vocabulary) for _ in range(80)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.choice([0, 2, 4, 8, 12])):
                copy[rng.randrange(80)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += ["", "One", "one", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dup.near_duplicates(docs, words=2).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()})
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert got == dict(enumerate(group))


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (400, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None] * 4), (902, [5, 5])]
    table = spark.createDataFrame(rows, "vec_id long, components array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_k(table, table.filter("vec_id % 50 = 0"), 5).collect()}
    want = {}
    for q in range(0, 400, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want |= {(q, r + 1): (i, -s) for r, (s, i) in enumerate(best)}
    assert got == want


def test_pairs_of_vector_blocks_are_searched_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    vectors = np.random.default_rng(3).integers(-200, 200, (300, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, components array<long>")
    found = vector_search.top_k(table, table.filter("vec_id % 10 = 0"), 4)
    assert found._jdf.queryExecution().sparkPlan().toString().count("Scan parquet") == 2
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1  # only the matches
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    for q in range(0, 300, 10):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:4]
        assert [got[q, r + 1] for r in range(4)] == [(i, -s) for s, i in best]


def test_large_components_are_compared_exactly(spark):
    rng = np.random.default_rng(6)
    vectors = [[int(x) for x in rng.integers(-9, 9, 4)] for _ in range(200)] + [[2_000_000 * 64, -1, 3, 0], [-(1 << 31), 1 << 30, 1, 1], [1 << 30, 0, 0, 1]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, components array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_k(table, table.filter("vec_id in (0, 7, 200, 201)"), 5).collect()}
    for q in 0, 7, 200, 201:
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [got[q, r + 1] for r in range(5)] == [(i, -s) for s, i in best]
    embeddings = spark.createDataFrame([(1, [2e6, 0.5]), (2, [float("inf"), 1.0]), (3, [1.0, None])], "vec_id long, embedding array<double>")
    assert [r.components for r in vector_search.scaled(embeddings).collect()] == [[128_000_000, 32], [None, 64], [64, None]]


def test_packing_is_gapless_and_certified(odd):
    got = packing.pack_documents(odd, BYTES).toPandas().sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id").length.cumsum()
    assert (ends - got.length == got.offset).all() and ends.max() <= 1024
    lengths = np.random.default_rng(2).integers(1, 1024, 3000)
    sequence, _ = packing.best_fit_decreasing(lengths, 1024)
    assert np.bincount(sequence, lengths).max() <= 1024
    assert packing.fewest_sequences(lengths, 1024) <= sequence.max() + 1 <= packing.fewest_sequences(lengths, 1024) * 1.02


def test_huffman_code_round_trip_and_limit():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    lengths = token_file.code_lengths(counts, 5)
    assert lengths.max() <= 5 and lengths[0] == 0 and (0.5 ** lengths[1:].astype(float)).sum() == 1
    ids = np.random.default_rng(0).choice(12, 5000, p=counts / counts.sum())
    code = token_file.HuffmanCode(lengths)
    bits, marks = code.encode(ids)
    assert (code.decode([bits, bits], [marks, marks], [5000, 5000])[1] == ids).all()


def test_token_file_reads_back_every_document(spark, odd, tmp_path):
    token_file.write_token_file(odd, WORDS, str(tmp_path / "file"))
    got = token_file.read_token_file(spark, str(tmp_path / "file")).collect()
    plain = Tokenizer.from_file(WORDS)
    want = sorted([*plain.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in ODD)
    assert sorted(r.ids for r in got) == want
    crc = [r.ids_crc32 for r in token_file.read_token_file(spark, str(tmp_path / "file"), summary=True).collect()]
    assert sorted(crc) == sorted(zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in want)


def test_languages_are_told_apart(spark):
    texts = {"en": "the cat and the dog went with that thing", "de": "der hund und die katze sind nicht hier"}
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 5)), lang) for i, (lang, t) in enumerate([*texts.items()] * 40)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the dog"), (2, "die katze"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(asked, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert language_id.identify_languages(asked, None).filter("lang_pred = 'und'").count() == 5


def test_disguised_words_count_as_toxic(spark):
    plain = spark.createDataFrame([(i, "what an idiot and a clown, stupid thing") for i in range(50)], "doc_id long, text string")
    letters = toxicity.count_letters(plain)
    asked = ["what an 1d10t", "stuuupid", "c.l.o.w.n", "an i d i o t here", "a clown", "nothing 555 here", None]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = {r.doc_id: r.matches for r in toxicity.count_toxic_words(docs, ["idiot", "clown", "stupid"], letters).collect()}
    assert [got[i] > 0 for i in range(7)] == [True] * 5 + [False] * 2


def test_every_disguised_word_counts_where_words_are_spaced_or_joined(spark):
    plain = spark.createDataFrame([(i, "you are a stupid idiot and a clown, well") for i in range(50)], "doc_id long, text string")
    letters = toxicity.count_letters(plain)
    common = dict.fromkeys("you are a stupid idiot and clown well".split(), 50)
    # Insults made up for the test.
    asked = {"you are a s t u p i d": 1, "s t u p i d i d i o t": 2, "s t u p i d , so s t u p i d": 2, "well...1d10t": 1, "1d10t...cl0wn": 2,
             "well.c.l.o.w.n": 1, "y o u a r e w e l l": 0, "a n d " * 100 + "i d i o t": 1}
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = {r.doc_id: r.matches for r in toxicity.count_toxic_words(docs, ["idiot", "clown", "stupid"], letters, common).collect()}
    assert [got[i] for i in range(len(asked))] == list(asked.values())


def test_long_clean_text_is_not_toxic_by_chance_finds(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abdefgklmnoprstu", k=6)) for _ in range(400)]

    def text(length: int, at: dict[int, str]) -> str:
        return " ".join(at.get(i) or rng.choice(vocabulary) for i in range(length))

    # Made up for the test: "idiom" is clean but begins like "idiot".
    rows = [(i, text(50, {7: "idiot", 20: "clown", 31: "idiot"}), 1) for i in range(100)]
    rows += [(i, text(50, {9: "idiom"} if i % 50 == 0 else {}), 0) for i in range(100, 400)]
    chance = {i: "idiom" for i in range(500, 20_000, 1000)}
    rows += [(900, text(20_000, chance), None), (901, text(20_000, chance | {9010: "idiot", 9020: "clown", 9040: "idiot", 9055: "clown"}), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).collect()}
    assert got[900] < 0.5 <= got[901]
    assert all((got[i] >= 0.5) == (i < 100) for i in range(400))


def test_toxicity_learns_from_all_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_LABELLED", 2, raising=False)
    docs = spark.createDataFrame([(i, f"Word{'abcdefgh'[i]} here, here") for i in range(8)] + [(8, "here"), (9, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, toxic int")
    got = {r.word: (r.toxic, r.n) for r in toxicity.labelled_words(docs, labels).collect()}
    assert got == {f"word{'abcdef'[i]}": (i % 2, 1) for i in range(6)} | {"here": (3, 6)}
    assert toxicity.common_words(docs) == {"here": 17}


def test_toxicity_never_sends_all_labels_to_every_task(spark, odd):
    labels = spark.createDataFrame([(1, 0), (4, 1)], "doc_id long, toxic int")
    words = toxicity.labelled_words(odd, labels)
    assert "Broadcast" not in words._jdf.queryExecution().executedPlan().toString()
    assert {r.word: (r.toxic, r.n) for r in words.collect()} == dict.fromkeys(["one", "two", "three", "four"], (1, 1))


def test_conversations_read_back_and_mask_covers_the_assistant(spark):
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "\n é\U0001f600 <\\|x|> ok "), (1, 2, "a\\n\nb", None),
             (2, None, None, "x"), (2, 0, "assistant", "")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), BYTES)
    got = {r.conv_id: r for r in chat_format.conversation_digests(formatted, BYTES).collect()}
    text = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns[:3])
    assert got[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest() and got[1].n_turns == 3
    assert got[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest()
    assert (got[2].n_turns, got[2].loss_chars) == (2, 0)


def test_ids_under_the_loss_mask_are_exactly_the_assistants_text(spark):
    texts = ["\n\nhello", " a ", "\n", "x\n", "\n<|im_sep|>\n", "é\U0001f600"]  # made up for the test
    turns = [(i, turn, role, text) for i, text in enumerate(texts) for turn, role in enumerate(["user", "assistant", "assistant"])]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), BYTES)
    tokenizer = chat_format.template_tokenizer(BYTES)
    for row in formatted.collect():
        assert list(chat_format.learned_texts(tokenizer, row.ids, row.loss)) == [texts[row.conv_id]] * 2


def test_characters_of_several_tokens_are_learned_whole():
    tokenizer = chat_format.template_tokenizer(BYTES)
    for text in ["\U00013000 ok", "\u0f3a", "\U0001f9ff\U0001f9ff", "ok \U00013000"]:  # made up for the test
        turn, begin, end = chat_format.render_turn("assistant", text)
        code = tokenizer.encode(turn, add_special_tokens=False)
        mask, covered = chat_format.loss_mask(*chat_format.token_spans(code.offsets, len(turn)), np.array([[begin, end]]))
        assert list(chat_format.learned_texts(tokenizer, code.ids, mask.tolist())) == [text] and covered == [(begin, end)]


def test_stages_keep_columns_with_any_name(spark):
    rows = [(i, "some clean words here" if i < 3 else f"text {i}", "x", "y", "z", "w") for i in range(6)] + [(5, "text 5", "x", "y", "z", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, listed string, keep string, digest string, _kept string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for kept, ids in [(toxicity.drop_toxic(docs, labels), [0, 1, 2, 3, 4, 5, 5]), (exact_dedup.drop_copies(docs), [2, 3, 4, 5]),
                      (near_dup.drop_near_duplicates(docs), [0, 3, 4, 5, 5])]:
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == ids


def test_empty_tables_give_empty_results(empty, spark):
    results = [exact_dedup.find_copies(empty), mixing.mixing_plan(empty), mixing.mix_documents(empty), near_dup.near_duplicates(empty),
               packing.pack_documents(empty, BYTES), toxicity.score_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int")),
               sharding.assign_shards(empty.selectExpr("doc_id", "0L n"), ["doc_id"], "n", 10)]
    assert [r.count() for r in results] == [0] * len(results)
