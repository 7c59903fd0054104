"""Conversation tries, packed sequences and phrases of small made-up rows, against direct solutions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from feedloom.llm import byte_bpe, phrase_mining, prefix_trie, sequence_packing


def by_key(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is None, v) for v in r])


# --- conversations --------------------------------------------------------------------

TURN = "conv_id bigint, turn int, role string, text string, depth string, path string, range string"


def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node of the trie, from a dictionary of prefixes."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        turns = tuple(turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return [
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, m in members.items()
    ]


@pytest.mark.parametrize("range_turns", [30, 200_000])
def test_trie_matches_a_dictionary_of_prefixes(spark, monkeypatch, range_turns):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    rng = random.Random(5)
    # Made-up turns: few different ones, so that many conversations begin alike, and two long conversations.
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hello there", "yes", "", "tell me more please"]))
    conversations = {i: [say() for _ in range(rng.randint(0, 6))] for i in range(0, 180, 3)}
    conversations |= {i: [("user", "same opening"), ("assistant", "same answer")] for i in range(200, 260)}
    conversations |= {300: [("user", "again")] * 80, 301: [("user", "again")] * 70 + [("user", "stop")]}
    rows = [(c, t, role or None, text or None, "x", "y", "z") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = prefix_trie.trie_nodes(spark.createDataFrame(rows, TURN), ids)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert by_key(got.collect()) == by_key(trie(conversations))


def test_turns_without_a_number_come_first_and_an_empty_table_has_no_nodes(spark):
    turns = spark.createDataFrame([(1, 1, "user", "b", "", "", ""), (1, None, "user", "a", "", "", ""), (2, 1, "user", "a", "", "", "")], TURN)
    assert by_key(prefix_trie.trie_nodes(turns).collect()) == by_key(trie({1: [("user", "a"), ("user", "b")], 2: [("user", "a")]}))
    assert prefix_trie.trie_nodes(turns.limit(0)).count() == 0


# --- sequences ------------------------------------------------------------------------

DOCUMENT = "doc_id bigint, text string, lang string, length string, piece string, rank string"


def tokenizer_definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_match_the_tokenizer_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    definition = tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    rng = random.Random(3)
    words = ["tea", "Straße", "it's", "été", "“quoted”,", "<|endoftext|>", "100", "🙂!", "…", "longer", "x" * 60, "≠"]
    texts = [rng.choice([" ", "\n"]).join(rng.choices(words, k=rng.choice([1, 5, 40, 90]))) for _ in range(150)] + [None, "", " \t", "tea " * 500]
    docs = spark.createDataFrame([(i, t, "en", "", "", "") for i, t in enumerate(texts)], DOCUMENT)
    capacity = 256
    want = []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            want.append((i, start // capacity, start, len(piece), crc32(np.array(piece, "<u4").tobytes())))
    got = sequence_packing.packed(docs, definition, capacity).collect()
    assert sorted(tuple(r)[:5] for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-sum(w[3] for w in want) // capacity) + 1
    assert sequence_packing.packed(docs.limit(0), definition).count() == 0


def test_best_fit_equals_placing_one_piece_at_a_time():
    rng = random.Random(8)
    for _ in range(30):
        capacity = rng.choice([10, 64])
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 200))), reverse=True)
        gaps = []
        for length in lengths:
            room = [g for g in gaps if g >= length]
            gap = min(room) if room else capacity
            if room:
                gaps.remove(gap)
            gaps.append(gap - length)
        runs = sequence_packing.best_fit(np.bincount(lengths, minlength=capacity + 1), capacity)
        ranks = np.arange(len(lengths))
        run = np.searchsorted(runs["rank"], ranks, "right") - 1
        sequence = runs["sequence"][run] + (ranks - runs["rank"][run]) // runs["each"][run]
        filled = np.bincount(sequence, np.array(lengths[::-1]))
        assert sorted(capacity - filled) == sorted(gaps)


# --- phrases --------------------------------------------------------------------------


def phrases(rows, least, top):
    """Scores of all phrases, from counts of every stretch of up to five words."""
    found, n, result = Counter(), Counter(), []
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").replace("É", "\0").lower().replace("\0", "É")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            found.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in found.items() if a >= least and len(p[1]) > 1}
    around = Counter()
    for (lang, p), a in candidates.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                around[lang, p[i : i + k]] = max(around[lang, p[i : i + k]], a)
    scored = defaultdict(list)
    for (lang, p), a in candidates.items():
        if around[lang, p] < a:
            score, k = min((1000 * a * n[lang] // (found[lang, p[:k]] * found[lang, p[k:]]), k) for k in range(1, len(p)))
            scored[lang].append((-score, -a, " ".join(p).encode(), found[lang, p[:k]], found[lang, p[k:]]))
    for lang, rows in scored.items():
        result += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(result)


@pytest.mark.parametrize("held", [50, 500_000])
def test_phrases_match_counts_of_every_stretch(spark, monkeypatch, held):
    monkeypatch.setattr(phrase_mining, "HELD_WORDS", held)
    rng = random.Random(4)
    words = ["the", "old", "Tea", "house", "by", "river", "É", "stands."]
    text = lambda: " ".join(rng.choice(words) if rng.random() < 0.7 else "New York\tcity hall tower," for _ in range(rng.randint(1, 60)))
    rows = [(i, text(), rng.choice(["en", "de", None]), "", "", "") for i in range(120)]
    rows += [(500, None, "en", "", "", ""), (501, "", None, "", "", ""), (502, "a a a a a a\na a a", "de", "", "", "")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    got = phrase_mining.collocations(docs, least=8, top=30)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = phrases(rows, 8, 30)
    assert len(want) > 60
    assert sorted(tuple(r) for r in got.collect()) == want


def test_no_frequent_phrases_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "just one text", "en", "", "", "")], DOCUMENT)
    assert phrase_mining.collocations(docs).count() == 0
    assert phrase_mining.collocations(docs.limit(0)).count() == 0


# --- byte-level BPE -------------------------------------------------------------------


def test_texts_without_spaces_are_forgotten_in_time(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 5_000)
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoder = byte_bpe.Encoder(vocabulary)
    rng = random.Random(6)
    for _ in range(40):
        # Made-up text: characters in any order.
        text = "".join(chr(rng.randint(0x4E00, 0x4F00)) for _ in range(200))
        assert b"".join(vocabulary.tokens[i] for i in encoder.encode([text])[0]) == text.encode()
        assert sum(map(len, set(encoder.merged).difference(encoder.whole))) < 10_000
