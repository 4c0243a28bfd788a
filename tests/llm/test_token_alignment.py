"""Token alignment against a plain reading of both tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightdeck.llm import token_alignment

TEXTS = [None, "", " ", "a", "Hello world", "  two  spaces ", "naïve café — 東京 2024", "é 👩‍👩‍👧 ok", "x<|endoftext|> </s> <s>",
         "▁ a piece mark", "tab\t\n\n end\r\n", "nul \0 byte", "aaaaaaaaaaaaaaaaaaaaa----------------========", "ﬁ ½ Å",
         "word " * 3000, "<0x41> <unk>", "z" * 3000]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_measures(paths, texts):
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    documents, groups = Counter(), []
    for text in texts:
        cut = []
        if text:
            a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            a_tokens = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
            pieces = [b.id_to_piece(i) for i in b_ids]
            b_tokens = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in zip(b_ids, pieces)]
            if b"".join(a_tokens) == b"".join(b_tokens) == (" " + text).encode():
                i = j = at = to = 0
                while i < len(a_ids):
                    group = ([], [])
                    while not group[0] or at != to:
                        if at <= to:
                            group[0].append(a_ids[i])
                            at, i = at + len(a_tokens[i]), i + 1
                        else:
                            group[1].append(b_ids[j])
                            to, j = to + len(b_tokens[j]), j + 1
                    cut.append(group)
        groups.append(cut)
        documents.update({(x, y) for g in cut for x in g[0] for y in g[1]})
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    for cut in groups:
        links = [(x, y) for g in cut for x in g[0] for y in g[1]]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in cut)
        yield (sum(len(g[0]) for g in cut), sum(len(g[1]) for g in cut), len(cut), len(links),
               sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links),
               hashlib.sha256(written.encode()).hexdigest() if cut else "")


@pytest.mark.parametrize("packet_chars", [4_000_000, 300])
def test_measures_equal_the_libraries(spark, paths, packet_chars):
    rng = random.Random(packet_chars)
    texts = TEXTS + ["".join(rng.choices(" \n\taé'sB1,.-東▁", k=rng.randrange(60))) for _ in range(150)]
    texts += [" ".join(rng.choices("the tokenizer Überraschung läuft quickly 1234567 x=y+1;".split(), k=30)) for _ in range(100)]
    texts += texts[:20] + ["a copy"] * 30
    docs = spark.createDataFrame([(i, t, 7, b"k") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a int, key binary").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_documents(spark, docs, *paths, packet_chars).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(plain_measures(paths, texts)):
        assert got[i] == want, texts[i]


def test_repeated_rows_and_empty_table(spark, paths):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    got = token_alignment.align_documents(spark, docs, *paths).collect()
    assert sorted(r.count_sum for r in got) == [0, 4, 4]
    assert token_alignment.align_documents(spark, docs.limit(0), *paths).count() == 0
