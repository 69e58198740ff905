"""Token alignment against a plain walk over byte offsets; all texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rivulet.llm.alignment import TokenPair, align_tokens, link_counts

TEXTS = [
    "The quick brown fox, it isn't quick: 12345 times!",
    "Größe über 漢字かな交じり文 and emoji 😀👍🏽 in one line",
    "two  spaces,\ttabs\r\nand   a wider gap \n\n",
    " leads with a space",
    "<|endoftext|> and <s> </s> <unk> <0x41> are plain text",
    "a lower one eighth block ▁ is not a space",
    "nul \x00 and \x1b escape, soft­hyphen, ﻿ mark",
    "x",
    "",
    None,
    "The quick brown fox, it isn't quick: 12345 times!",
    "word " * 300 + "end",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def byte_of(char):
    """The byte behind a character of the byte-level vocabulary, by the tokenizer's own decoding rule."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return ord(char) if ord(char) in shown else hidden[ord(char) - 256]


def walked(texts, files):
    """For every text, its groups as ([first ids], [second ids]), found by stepping through both token lists."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    out = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spell_a = [bytes(byte_of(c) for c in first.id_to_token(i)) for i in a]
        spell_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups = []
        if text and b"".join(spell_a) == (" " + text).encode() == b"".join(spell_b):
            i = j = at_a = at_b = 0
            group = ([], [])
            while i < len(a) or j < len(b):
                if at_a <= at_b:
                    group[0].append(a[i])
                    at_a += len(spell_a[i])
                    i += 1
                else:
                    group[1].append(b[j])
                    at_b += len(spell_b[j])
                    j += 1
                if at_a == at_b:
                    groups.append(group)
                    group = ([], [])
        out.append(groups)
    return out


def told(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_link_counts_equal_a_plain_walk(spark, files):
    expected = walked(TEXTS, files)
    assert not expected[5] and expected[4]  # the tokens cannot spell a literal U+2581
    total = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest = {}
    for (_, b), n in total.items():
        highest[b] = max(n, highest.get(b, 0))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r.doc_id: r for r in link_counts(docs.repartition(3), *files).collect()}
    assert len(rows) == len(TEXTS)
    for i, groups in enumerate(expected):
        counts = [(total[a[-1], b[-1]], highest[b[-1]]) for a, b in groups]
        assert tuple(rows[i])[1:] == (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            sum(n == most for n, most in counts),
            sum(n for n, _ in counts),
            hashlib.sha256(told(groups).encode()).hexdigest() if groups else "",
        )


def test_words_are_forgotten_without_a_change(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        pair = TokenPair(a.read(), b.read(), most_words=2)
    for _ in range(2):
        for text, expected in zip(TEXTS, walked(TEXTS, files), strict=True):
            (place,), words = pair.by_word([text])
            parts = [words[w] for w in place]
            assert ";".join(part[0] for part in parts) == told(expected) if None not in parts else not expected


def test_aligned_tokens_are_returned_in_groups(spark, files):
    docs = spark.createDataFrame([(1, TEXTS[1]), (None, None)], "doc_id long, text string").selectExpr("*", "1 AS groups")
    rows = {r.doc_id: r.groups for r in align_tokens(docs, *files).collect()}
    assert [tuple(g) for g in rows[1]] == walked(TEXTS[1:2], files)[0]
    assert rows[None] == []


def test_no_documents_give_no_rows(spark, files):
    assert link_counts(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
