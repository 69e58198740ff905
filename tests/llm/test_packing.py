"""Token ids found word by word against those of the plain tokenizer; odd texts are made up for the tests."""

import os
import tracemalloc

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rivulet.llm.packing import WordTokens
from rivulet.sources.tables import read_table

ODD = [
    "<|endoftext|> and <|startoftext|>, foo<|endoftext|>bar <|ENDOFTEXT|> a|b || |",
    "The THE the. It isn't; we'll see: 3.5, 1,000! Really?? ...end.",
    "Größe ÉCOLE İstanbul ΑΣ aΣ. 漢字。かな! ½ ² e\u0301.",
    "tabs\tand\x0bother\x0cspace\u2003here\u00a0too.\u2003x \x85 y.\x85z",
    "",
    " ",
    "word. word, word; word: word! word?word .word",
    "nul \x00 x.\x00 y",
]


@pytest.mark.parametrize("most_words", [3, 400_000])
def test_ids_equal_those_of_the_tokenizer(spark, sf0001, most_words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        tokens = WordTokens(file.read(), most_words)
    texts = ODD + [r.text for r in read_table(spark, sf0001, "documents").where("text is not null").collect()]
    for _ in range(2):
        for at in range(0, len(texts), 40):
            some = texts[at : at + 40]
            found = [ids.tolist() for ids in tokens.encode(pa.array(some))]
            assert found == [x.ids for x in plain.encode_batch(some, add_special_tokens=False)]


def test_remembered_words_take_little_memory():
    """Made-up words, each met once; a Python string alone takes more than 50 bytes."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = WordTokens(file.read())
    texts = pa.array([" ".join(f"w{i:x}" for i in range(at, at + 1000)) for at in range(0, 50_000, 1000)])
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    for at in range(0, len(texts), 10):
        for _ in tokens.encode(texts.slice(at, 10)):
            pass
    kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert kept < 80 * 50_000
