"""Token alignment against the libraries and a plain merge. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from murmur.llm import token_links
from murmur.llm.storage import saved

TEXTS = ["The quick brown fox.", "naïve café — 北京 🙂🙂 \u0000 x", "  two  spaces\n\n and\tlines \r\n", "a ▁ b", "", None,
         "<|endoftext|> and <s> or </s><unk>", " ", "12345 6789 ÉTÉ été", "The quick brown fox.", "\u00a0\u2003 e\u0301 ﬁ", "x" * 3000]


def by_definition(texts: list[str | None], a_file: str, b_file: str) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    letters = token_links._byte_letters()
    all_groups = []
    for text in texts:
        if not text:
            all_groups.append([])
            continue
        ids, codes = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)], []
        codes.append([bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]])
        codes.append([bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if any(b"".join(c) != (" " + text).encode() for c in codes):
            all_groups.append([])
            continue
        ends = [np.cumsum([*map(len, c)]).tolist() for c in codes]
        groups, start = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [e.index(end) + 1 for e in ends]
            groups.append(tuple(i[s:t] for i, s, t in zip(ids, start, stop)))
            start = stop
        all_groups.append(groups)
    counts = Counter((x[-1], y[-1]) for groups in all_groups for x, y in groups)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    rows = []
    for i, groups in enumerate(all_groups):
        said = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        links = [counts[x[-1], y[-1]] for x, y in groups]
        rows.append((i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(groups),
                     sum(n == highest[y[-1]] for n, (_, y) in zip(links, groups)), sum(links),
                     hashlib.sha256(said.encode()).hexdigest() if said else ""))
    return rows


@pytest.mark.parametrize("piece, frequent", [(7, 3), (1 << 16, 1 << 20), (64, 0)])
def test_alignment_matches_a_plain_merge(spark, piece, frequent):
    """Small pieces and a short table of frequent links give the same rows."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    aligned = saved(token_links.align(docs, *files, piece), "aligned")
    rows = token_links.rate_links(aligned, frequent).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == by_definition(TEXTS, *files)
    assert rows[0][1:] == rows[9][1:] and rows[0].n_a and not rows[3].n_a
    empty = saved(token_links.align(docs.limit(0), *files), "aligned")
    assert token_links.rate_links(empty).count() == 0


def test_pieces_of_a_merge_are_equal_and_keep_pairs():
    rnd = random.Random(3)
    for _ in range(200):
        a, b = (np.array(sorted(rnd.sample(range(300), rnd.randrange(0, 200)))) for _ in range(2))
        piece = rnd.randrange(2, 40)
        pieces = token_links.merge_pieces(a, b, piece)
        assert all(a1 - a0 + b1 - b0 <= piece + 1 for a0, a1, b0, b1 in pieces)
        i, j = token_links.common_ends(a, b, piece)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()
