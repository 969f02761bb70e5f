"""Token alignment against a walk along both token lists, on texts made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from monthcast.llm.alignment import WordAligner, align_texts, score_links
from monthcast.llm.byte_tokens import token_bytes
from monthcast.llm.word_tokens import tokenizer_file

TEXTS = [
    "Unbelievable tokenizers disagree about internationalisation.", "a  b", " a", "a ", "", None, "   ", "▁x", "<s> <|endoftext|>", "a\tb \n c",
    "Größe ひらがな 😀😀 x　y\xa0z", "x" * 5000, "1234567 89,0.1", "don't can't 'll", "one two one two " * 300, "\x00 end", "one two",
]
SCHEMA = "doc_id long, text string, groups string, _row long"


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def walk(text: str | None, files: tuple[str, str]) -> tuple[list, list]:
    """Groups and overlapping pairs of one text, encoded whole."""
    library = Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    with open(files[0], encoding="utf-8") as file:
        known = token_bytes(file.read())
    if not text:
        return [], []
    a = [(i, known[i]) for i in library.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, WordAligner._piece_bytes(model.id_to_piece(i))) for i in model.encode(text)]
    if b"".join(x for _, x in b) != (" " + text).encode():
        return [], []
    groups, links, i, j, end_a, end_b = [[[a[0][0]], [b[0][0]]]], [(a[0][0], b[0][0])], 0, 0, len(a[0][1]), len(b[0][1])
    while (i, j) != (len(a) - 1, len(b) - 1):
        both = end_a == end_b
        if both:
            groups.append([[], []])
        if both or end_a < end_b:
            i, end_a_next = i + 1, end_a + len(a[i + 1][1])
            groups[-1][0].append(a[i][0])
        else:
            end_a_next = end_a
        if both or end_b < end_a:
            j, end_b = j + 1, end_b + len(b[j + 1][1])
            groups[-1][1].append(b[j][0])
        end_a = end_a_next
        links.append((a[i][0], b[j][0]))
    return groups, links


def test_alignment_equals_a_walk(spark, files):
    docs = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(TEXTS)], SCHEMA).coalesce(1)
    found = align_texts(docs, *files).collect()
    plain = [walk(text, files) for text in TEXTS]
    assert [r["doc_id"] for r in found] == [i // 2 for i in range(len(TEXTS))]
    for row, (groups, links) in zip(found, plain):
        assert row["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        counted = Counter()
        for link in row["links"]:
            counted[divmod(link["pair"], 1 << 32)] += link["n"]
        assert counted == Counter(links)

    total = Counter(link for _, links in plain for link in links)
    best = {}
    for (_, b), n in total.items():
        best[b] = max(best.get(b, 0), n)
    wanted = sorted((len(links), sum(total[k] == best[k[1]] for k in links), sum(total[k] for k in links)) for _, links in plain)
    scored = score_links(align_texts(docs, *files))
    assert sorted((r["n_links"], r["n_best"], r["count_sum"]) for r in scored.collect()) == wanted


def test_no_texts(spark, files):
    assert score_links(align_texts(spark.createDataFrame([], SCHEMA), *files)).count() == 0
