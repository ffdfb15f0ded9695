"""Tokenizer alignment against a plain version that follows every token. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnrisk.llm import byte_bpe, token_alignment


def _aligned(texts):
    """For every text: ids of both sides per group, or nothing."""
    first = Tokenizer.from_file(byte_bpe.default_tokenizer())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=token_alignment.default_pieces())
    alphabet = byte_bpe.encoding(byte_bpe.read_tokenizer(byte_bpe.default_tokenizer()))
    for text in texts:
        if not text:
            yield []
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        parts_a = [alphabet.decode_single_token_bytes(token) for token in a]
        names = [second.id_to_piece(token) for token in b]
        parts_b = [bytes([int(name[3:5], 16)]) if second.is_byte(token) else name.replace("▁", " ").encode()
                   for token, name in zip(b, names, strict=True)]
        if b"".join(parts_b) != (" " + text).encode():
            yield []
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in parts_a]), np.cumsum([len(x) for x in parts_b])
        edges = sorted(set(ends_a.tolist()) & set(ends_b.tolist()))
        grouped = [([], []) for _ in edges]
        for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
            for token, end in zip(ids, ends, strict=True):
                grouped[int(np.searchsorted(edges, end))][side].append(token)
        yield grouped


def _expected(texts):
    grouped = list(_aligned(texts))
    links = [[(a, b) for left, right in text for a in left for b in right] for text in grouped]
    counts = Counter(pair for text in links for pair in set(text))
    highest = defaultdict(int)
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    for text, pairs in zip(grouped, links, strict=True):
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in text)
        yield (sum(len(a) for a, _ in text), sum(len(b) for _, b in text), len(text), len(pairs),
               sum(counts[pair] == highest[pair[0]] for pair in pairs), sum(counts[pair] for pair in pairs),
               sha256(shown.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("hash_pairs", [4_000_000, 300])
def test_alignment_matches_every_token_followed(spark, monkeypatch, hash_pairs):
    monkeypatch.setattr(token_alignment, "HASH_PAIRS", hash_pairs)
    monkeypatch.setattr(token_alignment, "COUNT_BLOCK", 64)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    chance = random.Random(7)
    parts = [" ", " ", " ", "token", "izer", "straße", "'s", "\n", "é", "12", "!", "漢字", "<|endoftext|>", "<s>", "\x85", "🙂", "\t"]
    texts = ["".join(chance.choices(parts, k=chance.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "a▁b", texts[5], texts[5], "x" * 3000, "\n" * 2000 + "a", " a ", "<0x41> <unk>"]
    frame = spark.createDataFrame(list(enumerate(texts)) + [(5, texts[5])], "doc_id long, text string").repartition(5)
    frame = frame.withColumns({name: F.lit("clash") for name in ("pair", "n_a", "hash", "part", "block")})
    found = token_alignment.align_tokenizers(frame).collect()
    assert Counter(tuple(row) for row in found) == Counter(
        (doc_id, *row) for doc_id, row in zip([*range(len(texts)), 5], _expected([*texts, texts[5]]), strict=True))


def test_large_groups_link_all_their_tokens(monkeypatch):
    known = token_alignment.tokenizers(byte_bpe.read_tokenizer(byte_bpe.default_tokenizer()), Path(token_alignment.default_pieces()).read_bytes())
    texts = ["漢字 and 🙂🙂 emoji", "straße " * 9]
    tokens = [(known.first.encode_ordinary(" " + text), known.second.encode(text)) for text in texts]
    batch = pa.RecordBatch.from_arrays([pa.array([np.array(t[side], known.id_type).tobytes() for t in tokens], pa.binary()) for side in (0, 1)], names=["a", "b"])

    def links():
        found = Counter()
        for pair, uses, document in zip(*(x.tolist() for x in token_alignment.Aligned(batch, known).links()), strict=True):
            found[document, pair] += uses
        return found

    expected = links()
    monkeypatch.setattr(token_alignment, "_LARGE_GROUP", 1)
    assert links() == expected


def test_no_documents(spark):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hash_is_perfect_and_knows_its_keys():
    keys = np.random.default_rng(3).choice(1 << 40, 50_000, replace=False)
    made = token_alignment.PairHash(keys[:30_000])
    slots, known = made.look_up(keys)
    assert sorted(slots[:30_000]) == list(range(30_000)) and known.tolist() == [True] * 30_000 + [False] * 20_000
