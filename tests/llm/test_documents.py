"""Jobs over documents, against plain recomputation on small made-up texts with odd rows."""

import math
import os
import random
import shutil
import subprocess
import sys
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimrate.llm import boosting, curriculum, language_model, near_duplicates, packing, quality, recurrent, toxicity
from claimrate.llm.shared import held_out
from claimrate.workers import ship_package_code

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, id string, component string, score double"


def words_of(text):
    return (text or "").encode().lower().split()


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n))


def frame(spark, rows):
    """(doc_id, text, source) rows with further columns whose names clash with those that jobs use."""
    return spark.createDataFrame([(i, t, "en", s, None, 7, "x", "y", 0.5) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [sentence(rng, rng.choice([1, 3, 4, 40, 200])) for _ in range(60)]
    base = texts[5] = sentence(rng, 120)
    for k in range(1, 12):
        words = base.split()
        words[10 * (k % 11) + 3] = f"changed{k}"
        texts.append(" ".join(words))
    texts += [base, base.upper(), None, "", " \n\t ", "one", "ONE", "\x00 null byte", sentence(rng, 30_000), "long" * 30_000]
    made = [(i, t, random.Random(i).choice(["a", "b", "é", None])) for i, t in enumerate(texts)]
    return made + [made[5], made[7], (None, "no id here at all", "a"), (None, None, None)]


def brute_groups(rows, size, percent):
    sets = {}
    for i, text, _ in rows:
        w = words_of(text)
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[b] > label[a]:
                    label[b], changed = label[a], True
    return {i: (len(sets[i]), label[i]) for i in label}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicate_groups_equal_brute_force(spark, rows, size):
    found = near_duplicates.near_duplicates(frame(spark, rows), near_duplicates.Similarity(words=size)).collect()
    assert len(found) == len(rows)
    expected = brute_groups(rows, size, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)


@pytest.mark.parametrize("pair", ["yes no no yes|no yes yes no", "a b b a c|b a a b c", "a b c d e f|f e d c b a"])
def test_the_order_of_words_tells_shingles_apart(spark, pair):
    made = frame(spark, [(i, text, "a") for i, text in enumerate(pair.split("|"))])
    size = min(5, len(pair.split("|")[0].split()))
    found = near_duplicates.near_duplicates(made, near_duplicates.Similarity(words=size)).collect()
    assert all(r.kept for r in found)


def test_large_family_below_the_threshold_is_compared_in_blocks(spark):
    rng = random.Random(5)
    base = sentence(rng, 100, 10**6).split()
    made = []
    for i in range(60):
        words = list(base)
        for k in rng.sample(range(100), 4 if i % 2 else 1):
            words[k] = f"other{i}k{k}"
        made.append((i, " ".join(words), "a"))
    found = near_duplicates.near_duplicates(frame(spark, made), near_duplicates.Similarity(words=4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(made, 4, 80)


def test_one_of_each_group_stays(spark, rows):
    kept = near_duplicates.without_near_duplicates(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    ids = Counter(r.doc_id for r in kept.collect())
    expected = {i for i, (_, c) in brute_groups(rows, 5, 80).items() if i == c}
    assert ids == Counter(expected) + Counter({None: 2})


def test_register_estimate_is_close_to_the_true_similarity():
    rng = random.Random(1)
    shared = [f"s{k}" for k in range(4000)]
    a = shared + [f"a{rng.random()}" for _ in range(500)]
    b = shared + [f"b{rng.random()}" for _ in range(500)]
    sets, bounds = near_duplicates.shingle_sets(pa.array([" ".join(a), " ".join(b)]), 1)
    regs = near_duplicates.registers_of(sets, bounds, 4096)
    sizes = np.diff(bounds).astype(float)
    guess, _ = near_duplicates.estimated_similarity(regs[:1], regs[1:], sizes[:1], sizes[1:])
    assert abs(guess[0] - 0.8) < 0.04


def test_baseline_likelihood_and_model(spark, rows):
    learned = [r for r in rows if r[0] is None or zlib.crc32(str(r[0]).encode()) % 7 != 2]
    counts = Counter(w for _, t, _ in learned for w in [*words_of(t), None])
    total, smooth = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    small = language_model.ModelSize(looked_up=100, own_words=50)
    found = language_model.score_documents(frame(spark, rows), held_out("doc_id", 7, 2), small).collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, _ in rows if i is not None}
    for r in found:
        assert r.train_tokens == total and r.score < 0 and math.isfinite(r.score)
        if r.doc_id is not None:
            tokens = [*words_of(texts[r.doc_id]), None]
            assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / smooth) for w in tokens))
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2)


def test_recurrent_model_learns_order(spark):
    """Texts that count in order are far likelier than word frequencies say."""
    rng = random.Random(2)
    made = []
    for i in range(400):
        start = rng.randrange(20)
        made.append((i, " ".join(f"n{(start + k) % 20}" for k in range(40)), "a"))
    found = language_model.score_documents(frame(spark, made), held_out("doc_id", 7, 2)).where("held_out").collect()
    assert sum(r.score for r in found) > 0.7 * sum(r.base_score for r in found)


def test_network_learns_from_every_training_text(spark):
    """Each text has a word of its own, whose weights only that text can move."""
    documents = frame(spark, [(i, f"own{i} " + "then come the same words " * 3, "a") for i in range(300)])
    size = language_model.ModelSize(first_documents=20)
    vocabulary = language_model.Vocabulary.of(language_model.word_counts(documents, "text"), size)
    shape, weights = language_model.train_network(documents, "text", "doc_id", vocabulary, size)
    before = recurrent.new_weights(shape, vocabulary.token_counts)
    moved = np.abs(weights["input"] - before["input"]).max(axis=1) > 1e-5
    assert moved[vocabulary.tokens[vocabulary.tokens >= 0]].sum() >= 300 + 5


def test_mixture_meets_targets(spark, rows):
    found = curriculum.plan_mixture(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    size, target, taken = Counter(), {}, Counter()
    for r in found:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
        assert (r.first_position is None) == (r.taken == 0)
    ordered = sorted((s for s in size if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}
    budget, full = 1.5 * sum(size.values()), set()
    while True:
        level = (budget - sum(2 * size[s] for s in full)) / sum(weight[s] for s in ordered if s not in full)
        over = {s for s in ordered if s not in full and level * weight[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    for s in ordered:
        assert target[s] == pytest.approx(2 * size[s] if s in full else level * weight[s])
        assert abs(taken[s] - target[s]) <= 1
    again = curriculum.plan_mixture(frame(spark, rows[::-1]).repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_passes_follow_one_another_in_the_training_stream(spark, rows):
    plan = curriculum.plan_mixture(frame(spark, rows))
    placed = curriculum.place_mixture(plan).collect()
    shown = ["doc_id", "source", "size", "source_size", "target", "taken"]
    assert sorted(str([r[c] for c in shown]) for r in placed) == sorted(str([r[c] for c in shown]) for r in plan.collect())
    passes = [(r.first_word, min(r.taken, r.size)) for r in placed if r.taken]
    passes += [(r.second_word, r.taken - r.size) for r in placed if r.taken > r.size]
    end = 0
    for start, words in sorted(passes):
        assert start == end
        end += words
    assert end == sum(r.taken for r in placed)


def test_mixed_documents_come_in_order_and_number(spark, rows):
    documents = frame(spark, rows[:70])
    plan = {r.doc_id: r for r in curriculum.plan_mixture(documents).collect()}
    mixed = curriculum.mixed_documents(documents).collect()
    words = Counter()
    for r in mixed:
        words[r.doc_id] += len(words_of(r.text))
    assert words == Counter({i: r.taken for i, r in plan.items() if r.taken})


def test_words_learned_apart_give_the_ids_of_whole_texts():
    folder = os.environ["TOKENIZER_DIR"]
    texts = [
        "", "One two, TWO; two.", "It's DON'T 12,5 &&&. a,b x's' 'S' (two)", "Ça ŒUVRE straße \u212a e\u0301t\u00e9 \u0130stanbul\u00a0x",
        "J\u030c \u03a3\u0391\u03a3 \u4f60\u597d\u3000\uff01", "<|endoftext|> end", "an<|endoftext|>end", "<|EndOfText|>", "a\x1cb c\x1f\x85d\x0be",
    ]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain = Tokenizer.from_file(os.path.join(folder, name))
        expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
        words = packing.WordTokenizer(os.path.join(folder, name), kept=5)
        assert [np.frombuffer(ids, "<u4").tolist() for text in texts for ids in words.encode([text])] == expected
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)] == expected


def test_packing_needs_no_package_on_the_workers(tmp_path):
    """A task's code, loaded by a Python process that can't import this package."""
    ship_package_code()
    (tmp_path / "code").write_bytes(cloudpickle.dumps(packing.word_tokenizer))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    program = "import pickle, sys; print(pickle.load(open('code', 'rb'))(sys.argv[1]).encode(['two two'])[0].hex())"
    done = subprocess.run([sys.executable, "-I", "-c", program, file], cwd=tmp_path, capture_output=True, text=True)
    ids = Tokenizer.from_file(file).encode("two two", add_special_tokens=False).ids
    assert done.stdout.strip() == np.array(ids, "<u4").tobytes().hex(), done.stderr


def test_packing_places_every_token_once(spark, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    unique = [r for i, r in enumerate(rows) if r[0] is not None and r not in rows[:i]]
    found = packing.pack_documents(frame(spark, unique)).toPandas()
    for i, text, _ in unique:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = found[found.doc_id == i].sort_values("start")
        assert pieces.length.sum() == len(ids) and set(pieces.doc_tokens) == {len(ids)}
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.RandomState(0)
    lengths = rng.randint(1, 101, 500)
    sequence, offset = packing.best_fit_decreasing(lengths, 100)
    left = []
    expected = np.zeros(500, int)
    for i in np.argsort(-lengths, kind="stable"):
        fits = [x for x in left if x >= lengths[i]]
        if fits:
            expected[i] = 100 - min(fits)
            left.remove(min(fits))
            left.append(min(fits) - lengths[i])
        else:
            left.append(100 - lengths[i])
    assert (np.sort(offset) == np.sort(expected)).all() and sequence.max() + 1 == len(left)


def test_boosted_trees_learn_an_interaction():
    rng = np.random.RandomState(0)
    x = rng.rand(4000, 3)
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(float)
    forest = boosting.fit(x[:3000], y[:3000])
    assert ((forest.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert boosting.fit(x[:0], y[:0]).probability(x[:2]).tolist() == [0.5, 0.5]


def test_quality_on_held_out_documents(spark):
    """Made-up junk: tables of words with bars, against prose."""
    rng = random.Random(4)
    made = [(i, sentence(rng, 50).replace(" ", " | " if i % 3 == 0 else " "), "a") for i in range(300)] + [(900, None, None), (901, "", None)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(300)] + [(900, None, 1)], "doc_id long, quality int, toxic int")
    found = quality.score_quality(frame(spark, made), labels, held_out("doc_id", 4, 2)).collect()
    assert len(found) == len(made) and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in found if r.held_out and r.doc_id < 900)


def test_statistics_of_many_texts_need_little_memory():
    rng = random.Random(5)
    texts = pa.array([sentence(rng, 400) for _ in range(1000)] * 10)
    tracemalloc.start()
    found = quality.text_statistics(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6 and len(found) == len(texts)
    assert (found[:1000] == quality.text_statistics(texts[:1000])).all()


def test_disguised_insults_are_found(spark):
    """Made-up insults, plain for learning and disguised in held-out texts."""
    rng = random.Random(6)
    common = "the lamp stands near a green window and its light falls on old paper while rain drums outside my quiet room".split()

    def prose():
        return " ".join(rng.choices(common, k=20))

    plain, hidden = ["idiot", "moron", "stupid"], ["1d10t", "i d i o t", "m0r0n", "mooooron", "$tupid", "s.t.u.p.i.d"]
    made, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        insult = rng.choice(hidden if zlib.crc32(str(i).encode()) % 3 == 1 else plain) if toxic else "friend"
        made.append((i, f"{prose()} {insult} {prose()}", "a"))
        labels.append((i, None, int(toxic)))
    made += [(900, None, None), (901, "", None)]
    found = toxicity.score_toxicity(frame(spark, made), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), held_out("doc_id", 3, 1)).collect()
    assert len(found) == len(made)
    assert all(r.predicted == int(r.doc_id % 5 == 0 and r.doc_id < 900) for r in found)


def test_short_insults_are_found(spark):
    """Made-up texts, in which a three-letter word alone marks the toxic ones."""
    rng = random.Random(9)
    common = "the lamp is by a green window and its light falls on old paper as rain drums on my roof".split()
    made = [(i, " ".join([*rng.choices(common, k=15), "zog" if i % 5 == 0 else "fig", *rng.choices(common, k=15)]), "a") for i in range(600)]
    labels = spark.createDataFrame([(i, None, int(i % 5 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    found = toxicity.score_toxicity(frame(spark, made), labels, held_out("doc_id", 3, 1)).collect()
    assert all(r.predicted == int(r.doc_id % 5 == 0) for r in found)


def test_copies_of_a_long_toxic_text_hide_no_marker(spark):
    """Made-up texts: one of 2,500 random words, copied 60 times, and 25 different ones with an insult."""
    rng = random.Random(8)
    long = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(2500))
    made = [(i, long, "a") for i in range(60)]
    made += [(i, f"{sentence(rng, 20)} number{'abcdefghij'[i % 10]} {'idiot' if i < 85 else 'friend'} {rng.choice(long.split())}", "a") for i in range(60, 400)]
    labels = spark.createDataFrame([(i, None, int(i < 85)) for i in range(400)], "doc_id long, quality int, toxic int")
    assert " idiot " in toxicity.fit_toxicity(frame(spark, made), labels, F.lit(False)).markers
    clean = labels.withColumn("toxic", F.lit(0))
    assert toxicity.fit_toxicity(frame(spark, made), clean, F.lit(False)).markers == {}


def test_empty_tables_give_empty_results(spark):
    nothing = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (
        near_duplicates.near_duplicates(nothing), curriculum.place_mixture(curriculum.plan_mixture(nothing)), packing.pack_documents(nothing),
        quality.score_quality(nothing, labels, F.lit(False)), toxicity.score_toxicity(nothing, labels, F.lit(False)),
        language_model.score_documents(nothing, F.lit(False)),
    ):
        assert result.count() == 0


def test_word_tokenizer_remembers_as_many_words_as_the_job_asks_for():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [f"word{i} other{i}, more{i}" for i in range(200)]
    many = packing.word_tokenizer(file)
    ids = many.encode(texts)
    assert len(many.known) >= 600
    few = packing.word_tokenizer(file, words_kept=30)
    assert few.encode([text + " new" for text in texts])[0].startswith(ids[0])
    assert few.encode(texts) == ids and len(few.known) <= 30 and len(few.parts) <= 60


def test_packing_tells_its_workers_how_many_words_to_remember(spark, tmp_path):
    file = str(tmp_path / "word_bpe_49k.json")
    shutil.copy(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), file)
    made = [(i, f"word{i} other{i}, more{i}", "a") for i in range(200)]
    assert packing.pack_documents(frame(spark, made), file, words_kept=30).count() == 200

    def limits(batches):
        import tokenizers

        for batch in batches:
            kept = [t.kept for name, t in vars(tokenizers).get("_word_tokenizers", {}).items() if name == file]
            yield batch.slice(0, len(kept)).set_column(0, "id", pa.array(kept, pa.int64()))

    found = {row[0] for row in spark.range(0, 64, 1, 32).mapInArrow(limits, "id long").collect()}
    assert found == {30}
