"""Text jobs against brute-force versions, round trips and held-out labels, on small made-up rows.

The rows hold nulls, empty texts, one very long text, repeated rows and ids, and a column
named like an output.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from sentencepiece import sentencepiece_model_pb2

from staffwise.llm import (
    components,
    context_tree,
    line_templates,
    passages,
    pieces,
    quality,
    sharding,
    simhash,
    templates,
    toxicity,
    windows,
)
from staffwise.llm.hashing import mixed

SCHEMA = "doc_id long, text string, kept string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n)).capitalize() + "."
    shared = prose(40)
    texts = [None, "", " \t\n", "one", "x" * 3000, prose(20_000), "a b a b a b a b"]
    texts += ["\n".join(prose(rng.randint(5, 40)) for _ in range(4)) for _ in range(40)]
    texts += [f"{prose(30)} {shared}\n{prose(9)}" for _ in range(12)]
    texts += [texts[10]] * 3 + [texts[11].replace("a", "A", 1), "Home | News | About | Shop | Help"]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return [*rows, rows[8], (9, "another text under a used id", None), (None, shared, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rank(doc_id):
    return -(1 << 63) if doc_id is None else doc_id


def test_word_windows_match_brute_force(docs, rows):
    first: dict = {}
    split = [(d, (t or "").encode().split()) for d, t, _ in rows]
    for d, words in split:
        for k in range(len(words) - 12):
            key = tuple(words[k : k + 13])
            first[key] = min(first.get(key, rank(d)), rank(d))
    expected = Counter()
    for d, words in split:
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < rank(d) for j in range(k, k + 13)}
        expected[d, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()] += 1
    assert Counter(map(tuple, windows.remove_repeated_windows(docs, chunk_bytes=40_000).collect())) == expected


def test_passages_match_brute_force(docs, rows):
    first: dict = {}
    raw = [(d, (t or "").encode()) for d, t, _ in rows]
    for d, text in raw:
        for k in range(len(text) - 49):
            first[text[k : k + 50]] = min(first.get(text[k : k + 50], rank(d)), rank(d))
    expected = Counter()
    for d, text in raw:
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < rank(d):
                gone[k : k + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", gone))
        expected[d, len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone, strict=True) if not g)] += 1
    found = passages.remove_repeated_passages(docs, chunk_bytes=40_000).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in found) == expected


def test_longest_previous_factor_matches_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(50):
        n = int(rng.integers(1, 20))
        owners, shared = rng.integers(0, 5, n), np.append(0, rng.integers(0, 9, n - 1))
        expected = [
            max([shared[min(i, j) + 1 : max(i, j) + 1].min() for j in range(n) if owners[j] < owners[i]], default=0)
            for i in range(n)
        ]
        assert passages.longest_previous_factor(owners, shared).tolist() == expected


def test_simhash_groups_match_brute_force(spark, docs, rows):
    prints = []
    for d, text, _ in rows:
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints.append((d, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    smallest: dict = defaultdict(lambda: None)
    for g, (d, _) in zip(group, prints, strict=True):
        if d is not None and (smallest[g] is None or d < smallest[g]):
            smallest[g] = d
    expected = Counter((d, f"{p:016x}", smallest[g]) for g, (d, p) in zip(group, prints, strict=True))
    assert Counter(map(tuple, simhash.document_groups(spark, docs).collect())) == expected


def test_trie_finds_every_link_in_a_dense_cluster():
    rng = random.Random(2)
    values = np.array(sorted({0xABCD << 48 | sum(1 << rng.randrange(48) for _ in range(3)) for _ in range(300)}), np.uint64)
    a, b = simhash.trie_links(values, 16, 3)
    group = list(range(len(values)))
    for x, y in zip(a, b, strict=True):
        assert int(values[x] ^ values[y]).bit_count() <= 3
        group = [group[x] if g == group[y] else g for g in group]
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    assert all(group[i] == group[j] for i, j in np.argwhere(near))


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7)]
    found = components.connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {k: 0 for k in range(41)} | {100 + k: 100 for k in range(30)}


def test_shards_are_even_gapless_and_move_little(spark, docs, rows):
    found = sharding.document_shards(spark, docs).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sized = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, _ in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == sized
    many = spark.range(4000).selectExpr("id as doc_id", "string(id) as text")
    eight, nine = ({r["doc_id"]: r["shard"] for r in sharding.assign_shards(spark, many, n).collect()} for n in (8, 9))
    assert sum(eight[d] != nine[d] for d in eight) < 0.3 * len(eight)


def test_quality_figures_match_brute_force(docs, rows):
    expected = Counter()
    for d, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(grams)
        repeated = {j for k, g in enumerate(grams) if often[g] > 1 for j in range(k, k + 3)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        expected[d, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed] += 1
    found = quality.document_quality(docs).collect()
    assert Counter(tuple(r[:7]) for r in found) == expected
    assert not any(r["base_failed"] and r["kept"] for r in found)


def test_cleaning_drops_lines_and_documents(spark):
    good = "\n".join(" ".join(f"w{i}x{j}" for i in range(12)) + "." for j in range(8))
    bad = [good + "\nAll rights reserved.", "\n".join(f"a{i}%%% | b{i}&&& | c{i}***" for i in range(40))]
    found = quality.clean(spark.createDataFrame([(i, t, "own") for i, t in enumerate(bad)], SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(0, good, "own")]


def test_menus_and_notices_go_but_headings_and_verse_stay(spark):
    # Texts made up for this test.
    prose = "\n".join(" ".join(f"w{i}x{j}" for i in range(12)) + "." for j in range(8))
    verse = "So Much Depends\nupon\n\na red wheel\nbarrow\nGlazed with rain\nwater\n\nBeside the white\nchickens"
    menu = "Home\nNews\n\nLog in\n  About us\nContact"
    notices = ["Alle Rechte vorbehalten.", "Tous droits réservés", "TODOS LOS DERECHOS RESERVADOS", "© 2020 Someone", "Text: CC BY-SA 4.0"]
    texts = {
        f"{menu}\n{prose}": prose,
        f"{prose}\n{menu}\n": f"{prose}\n",
        f"First Heading\nSecond Heading\n{prose}\n{verse}": f"First Heading\nSecond Heading\n{prose}\n{verse}",
        "\n".join([*notices, prose]): prose,
        "\n".join([prose, *["Entry"] * 5, *["\n"] * 20_000]): None,
    }
    found = quality.assess(spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)).collect()
    got = {r["row"]["doc_id"]: r["clean_text"] for r in found}
    assert [got[i] for i in range(4)] == list(texts.values())[:4]
    assert "Entry" not in got[4] and got[4].startswith(prose)


def test_pieces_match_the_library_and_tile_the_text(docs, rows):
    model = pieces.load_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = Counter()
    for d, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected[d, tuple(ids), library.decode(ids)] += 1
    found = pieces.encode_documents(docs, model).collect()
    assert Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in found) == expected


@pytest.mark.parametrize("squeeze", [False, True])
def test_character_map_keeps_source_spans(squeeze):
    rules = sentencepiece_model_pb2.ModelProto()
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(pieces.load_model())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    coder = pieces.PieceCoder(model.SerializeToString())
    texts = ["  ｱﾞ　ﬁne ①②  ｶﾞ x", "Å ﷺ x", "plain text", "é é"]
    for text, (ids, ends) in zip(texts, coder.encode(texts), strict=True):
        cut = library.encode(text, return_type="proto").pieces
        assert ids[1:-1].tolist() == [p.id for p in cut]
        assert ends[1:-1].tolist() == [p.end for p in cut]


def test_templates_find_exchanged_values_but_not_mixed_ones(spark):
    item = "A farmer sells 12 kg of apples to Maria for 30 dollars and then gives 12 pears to Maria as a present."
    same = item.replace("12", "57").replace("Maria", "Omar")
    mixed = item.replace("12", "57", 1).replace("to Maria as", "to Omar as")
    rows = [(1, f"Some words before. {item} And after.", None), (2, f"Before. {same}", None), (3, f"Before. {mixed}", None), (4, None, None), (5, "", None)]
    found = templates.benchmark_matches(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    ).collect()
    assert {(r["doc_id"], r["exchanged"]) for r in found if r["share"] > 0.9} == {(1, False), (2, True)}


def test_changed_questions_are_found_and_other_texts_stay(spark):
    # Made-up questions: names that start a sentence, numbers as words, documents without ids, and a short question.
    items = [
        "Maria has 12 apples. Maria gives 5 apples to Peter. How many apples does Maria have left?",
        "A baker makes twelve loaves each morning and sells seven of them at the market before noon.",
        "When did Apollo 11 reach orbit?",
    ]
    texts = [
        (1, "Omar has 57 apples. Omar gives 9 apples to Lucy. How many apples does Omar have left?"),
        (2, "So: a baker makes thirty loaves each morning and sells twenty-two of them at the market before noon."),
        (None, items[1].replace("twelve", "nine").replace("seven", "four")),
        (None, items[1].replace("twelve", "fifty").replace("seven", "six")),
        (3, "We were asked in school: when did Apollo 12 reach orbit? Nobody in the room knew the answer."),
        (4, "Maria has a garden. Peter gives apples to the baker, who sells them at the market each morning."),
        (5, "When did the train reach Boston? It left the station before noon and was late again."),
        (6, "Omar has 57 apples. Lucy gives 9 apples to Omar. How many pears does Peter have left?"),
    ]
    found = templates.benchmark_matches(
        spark.createDataFrame([(d, t, None) for d, t in texts], SCHEMA), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    ).collect()
    assert sorted((r.item_id, r.doc_id or 0, r.exchanged) for r in found) == [(0, 1, True), (1, 0, True), (1, 2, True), (2, 3, True)]


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = [(1, "When did World War II end?"), (2, "Name the longest river of the whole continent."), (3, None), (4, "?")]
    texts = ["They asked: when did World War II end? Nobody knew.", "Then name the longest river of the whole continent, please.", "When did World War I end?", None]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    found = templates.benchmark_matches(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1.0, False), (1, 2, 1.0, False)]


def test_traits_of_words_in_a_template():
    codes = templates.WordCodes()
    numbers = ["5", "5km", "$5.00", "-3", "1/2", "٣", "one", "Two,", "twenty-one", "Twenty-One"]
    others = ["-", "one-and", "twenty-", "x2", "km5a", "²", "none", "(word)"]
    assert [w for w in numbers + others if codes[w.encode()] & templates.IS_NUMBER] == numbers
    assert [w for w in ["Paris", "(Ünal)", "The", "paris", "5A", "USA"] if codes[w.encode()] & templates.IS_NAME] == ["Paris", "(Ünal)", "USA"]
    assert codes[b"--"] & 15 == 0 and codes[b"..."] & 15 == codes[b""] & 15 == templates.IS_EMPTY and codes[b"Km"] & templates.IS_UNIT


def test_each_word_of_a_template_is_hashed_once_for_all_its_windows(monkeypatch):
    hashed = []
    monkeypatch.setattr(templates, "mixed", lambda values: hashed.append(len(values)) or mixed(values))
    words = "a b c d e f g h a b c d e f g h b a c d e f g h".split()
    code, slot = templates.template([w.encode() for w in words], templates.WordCodes())
    places, windows = templates.template_windows(code, slot, 8, 4)
    assert sum(hashed) == len(words) + len(windows)
    texts = [tuple(words[place : place + 8]) for place in places]
    assert len(texts) == 17 and len(set(texts)) == len(set(windows.tolist())) == len(set(zip(texts, windows.tolist(), strict=True)))


def test_line_templates_drop_later_copies(spark):
    names = "ann bob cid dee eve fay gus hal ian joe kim lea".split()
    rows = [(i, f"Job {i} was started by user {n} on host h{i}\n\nonly {n} wrote this", "own") for i, n in enumerate(names)]
    rows += [(90, None, None), (91, "", None)]
    found = {r["doc_id"]: tuple(r) for r in line_templates.drop_recurring_lines(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0] == rows[0] and found[90] == rows[12] and found[91] == rows[13]
    assert all(found[i] == (i, f"\nonly {n} wrote this", "own") for i, n in enumerate(names) if i)


def lines_left(spark, texts):
    rows = [(i, t, None) for i, t in enumerate(texts)]
    found = line_templates.drop_recurring_lines(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    return {r["doc_id"]: r["text"] for r in found}


def test_long_lines_are_dropped_from_the_second_document_on(spark):
    long = "the old mill by the river was sold to a baker from the next town in 1907"
    texts = [f"one\n{long}", f"two\n{long}\nshort line", "three\nshort line", long.replace("1907", "1911")]
    assert lines_left(spark, texts) == {0: texts[0], 1: "two\nshort line", 2: texts[2], 3: texts[3]}


def test_edited_copies_of_a_frequent_line_share_its_template(spark):
    line = "please read the house rules before you post here"
    texts = [f"{line}\nend" if i == 0 else line for i in range(11)]
    texts += [line.replace("house", "new"), "please read the letter that my aunt sent today"]
    left = lines_left(spark, texts)
    assert (left[0], left[11], left[12]) == (texts[0], "", texts[12])


def test_similar_lines_of_one_document_count_once(spark):
    names = "ann bob cid dee eve fay gus hal ian joe kim lea".split()
    texts = ["\n".join(f"this job was started by user {n}" for n in names), "this job was started by user max"]
    assert lines_left(spark, texts) == dict(enumerate(texts))


def test_context_tree_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    depth = context_tree.DEPTH
    contexts = rng.integers(97, 100, (60, depth)).astype(np.uint64)
    base = sum(contexts[:, k] << np.uint64(8 * (depth - k)) for k in range(depth))
    strings = np.unique(np.concatenate([base + np.uint64(x) for x in range(256)]))
    counts = np.where(strings & np.uint64(255) < 100, rng.integers(0, 9, len(strings)), 0)
    tree = context_tree.build(strings, counts, depth, 0)
    chances = context_tree.predict(tree, strings, depth, 0).prod(axis=1)
    assert np.allclose(np.bincount(np.unique(strings >> np.uint64(8), return_inverse=True)[1], chances), 1)


def test_sums_per_document_match_a_direct_sum():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 9, 600)
    keys = rng.integers(0, 2**56, 50, dtype=np.uint64)[rng.integers(0, 50, sizes.sum())]
    value = lambda found: (found % np.uint64(97)).astype(np.float32)
    expected = np.bincount(np.repeat(np.arange(600), sizes), value(keys))
    assert np.array_equal(context_tree._sums(keys, sizes, value), expected)


def test_token_figures_match_a_direct_count(docs, rows):
    held = lambda d: d is not None and d % 5 == 0
    tokens = [(d, [*(t or "").encode().lower().split(), b"\n"]) for d, t, _ in rows]
    counts = Counter(w for d, words in tokens if not held(d) for w in words)
    total, kinds = sum(counts.values()), len(counts)
    expected = Counter(
        (d, held(d), len(w), sum(x in counts for x in w), total, round(sum(np.log10((counts[x] + 1) / (total + kinds + 1)) for x in w), 3))
        for d, w in tokens
    )
    found = context_tree.score_texts(docs, held, chunk_bytes=60_000).collect()
    assert Counter((*r[:5], round(r["base_score"], 3)) for r in found) == expected
    assert all(r["score"] < 0 for r in found)


def test_upper_nodes_are_copied_by_a_broadcast_join(docs):
    scored = context_tree.score_texts(docs, lambda d: False, chunk_bytes=60_000)
    assert "BroadcastNestedLoopJoin" in scored._jdf.queryExecution().executedPlan().toString()


def test_toxicity_separates_held_out_texts():
    # Invented insults stand for toxic words.
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(500)]
    insults = ["zorkwit", "vumplehead", "quaxbrain"]

    def text(label: int) -> tuple[str, int]:
        words = rng.choices(plain, k=120)
        for at in rng.sample(range(120), 5 * label):
            words[at] = rng.choice(insults)
        return " ".join(words), label

    make = lambda n: [text(i % 2) for i in range(n)]
    model, test = toxicity.fit(make(300), make(200)), make(200)
    predicted = model.scores(t for t, _ in test) >= 0.5
    assert np.mean(predicted == [y == 1 for _, y in test]) > 0.95
    assert np.isfinite(model.scores(iter([None, ""]))).all()
    assert np.isfinite(toxicity.fit([], []).scores(iter(["a", None]))).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for made in (
        windows.document_windows(none),
        passages.document_passages(none),
        simhash.document_groups(spark, none),
        sharding.document_shards(spark, none),
        quality.clean(none),
        pieces.document_pieces(none, pieces.load_model()),
        context_tree.document_scores(none),
        line_templates.document_lines(spark, none),
        templates.benchmark_matches(none, spark.createDataFrame([], "item_id long, text string")),
        toxicity.document_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")),
    ):
        assert made.count() == 0


def test_checksums_of_what_is_left(docs, rows):
    found = {r["doc_id"]: r["kept_sha256"] for r in windows.document_windows(docs).collect()}
    assert found[0] == found[1] == hashlib.sha256(b"").hexdigest()


def test_simhash_groups_match_brute_force_with_missing_and_repeated_ids(spark, monkeypatch):
    # Chosen fingerprints in place of texts: a document without an id stands between two others, and two unlike texts share an id.
    prints = {"a": 0, "b": 7, "c": 63, "d": 1 << 40, "e": (1 << 40) + 1, "f": 0xFFFF << 20, "g": 0xFFFF << 44, "h": -1}
    rows = [(1, "a"), (None, "b"), (2, "c"), (8, "d"), (8, "f"), (5, "e"), (6, "f"), (8, "g"), (None, "h"), (1, "a")]
    frame = spark.createDataFrame([(d, t, prints[t]) for d, t in rows], "doc_id long, text string, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle: docs.select("doc_id", "fingerprint"))
    found = simhash.near_duplicate_groups(spark, frame)
    group = {t: {t} for t in prints}
    for a in prints:
        for b in prints:
            if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3:
                group[a] |= group[b]
                for member in group[a]:
                    group[member] = group[a]
    smallest = {t: min((d for d, other in rows if other in group[t] and d is not None), default=None) for t in prints}
    assert Counter(map(tuple, found.collect())) == Counter((d, prints[t], smallest[t]) for d, t in rows)


def test_components_of_nodes_with_large_numbers(spark):
    far = 2**63 - 1
    links = [(-far, far - k) for k in range(5)] + [(far - 9, far - 8), (far - 8, far - 7)] + [(-far + k, -far + k + 1) for k in range(20, 30)]
    found = components.connected_components(spark, spark.createDataFrame(links, "a long, b long"))
    expected = {(-far, -far), *((far - k, -far) for k in range(5)), *((far - k, far - 9) for k in (7, 8, 9)), *((-far + k, -far + 20) for k in range(20, 31))}
    assert {tuple(r) for r in found.collect()} == expected
