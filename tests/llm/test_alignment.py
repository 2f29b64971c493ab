"""Tokenizer alignment against a plain version that walks over every text."""

import hashlib
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from staylens.llm import alignment, tokens

#: Made-up texts with characters that one of the vocabularies reads in its own way.
ODD_TEXTS = ["a ", "  a", "a  b\n c", "\0x", "<s> <|endoftext|> </s>", "a▁b", "▁", "<0x41>", "é　x", "🙂🙂 　 ²", "\t\n", " ", "x" * 5000, "日本語。日本", "a\x1c b\x85 c"]


def plain(texts):
    """Per text: numbers of A and B tokens, groups, links, best links and summed counts, digest."""
    a = Tokenizer.from_file(tokens.default_tokenizer())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=alignment.default_pieces())
    symbols = {v: k for k, v in tokens.byte_symbols().items()}
    all_groups = []
    for text in texts:
        whole, sides = (" " + (text or "")).encode(), []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids
            sides.append([(i, bytes(symbols[c] for c in a.id_to_token(i))) for i in ids])
            sides.append([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)])
        groups = []
        if text and all(b"".join(t for _, t in side) == whole for side in sides):
            ends = [list(accumulate(len(t) for _, t in side)) for side in sides]
            place = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                group = []
                for s in range(2):
                    first = place[s]
                    while place[s] < len(sides[s]) and ends[s][place[s]] <= end:
                        place[s] += 1
                    group.append([i for i, _ in sides[s][first:place[s]]])
                groups.append(group)
        all_groups.append(groups)
    linked = [Counter((i, j) for x, y in groups for i in x for j in y) for groups in all_groups]
    count = Counter(pair for links in linked for pair in links)
    most = Counter()
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    rows = []
    for groups, links in zip(all_groups, linked):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(links.values()),
                     sum(n for p, n in links.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in links.items()),
                     hashlib.sha256(written.encode()).hexdigest() if written else ""))
    return rows, count


@pytest.mark.parametrize("size", [alignment.SLICE, 2000])
def test_alignment_equals_plain_version(spark, corpus, size, monkeypatch):
    odd = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    docs = corpus.select("doc_id", "text", "copy").unionByName(odd, allowMissingColumns=True).selectExpr("*", "1 AS slice", "2 AS pairs")
    monkeypatch.setattr(alignment, "SLICE", size)
    found, dictionary = alignment.align_tokenizers(docs)
    rows = docs.collect()
    expected, count = plain([r.text for r in rows])
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(((r.doc_id, *e) for r, e in zip(rows, expected)), key=repr)
    assert {(r.a, r.b): r.n for r in dictionary.collect()} == dict(count)


def test_alignment_of_nothing(spark):
    found, dictionary = alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"))
    assert found.count() == dictionary.count() == 0
    found, dictionary = alignment.align_tokenizers(spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 0, 0, 0, 0, "")]
    assert dictionary.count() == 0
