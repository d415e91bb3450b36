"""Sampled segmentations: exact round trips and the right frequencies."""

import math
from collections import Counter

from indicalake.llm import queries
from indicalake.llm.piece_sampling import PieceVocabulary, decode_pieces, load_lattices, sample_pieces

# Made up for the test, with characters that no piece covers.
TEXTS = ["The  cat sat.\n\n on the mat ", "", None, " ", "▁mark ▁", "\x00  😀 𒀀 ẛ̣", "x" * 3000, "you 的 Straße", "you 的 Straße"]


def test_round_trip_and_repeatability(spark):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(min(i, 7), t, 1) for i, t in enumerate(TEXTS)] + [(None, "null id", 1)],
                                 "doc_id long, text string, pieces int")
    got = decode_pieces(sample_pieces(docs, path), path).collect()
    assert sorted(r.text for r in got) == sorted(r.text or "" for r in docs.collect())
    assert all(r.lossless and r.n_pieces == len(r.pieces) for r in got)
    again = sample_pieces(docs.repartition(5), path).collect()
    assert Counter(tuple(r.pieces) for r in got) == Counter(tuple(r.pieces) for r in again)
    assert sample_pieces(docs.limit(0), path).count() == 0


def test_frequencies_follow_the_lattice(spark):
    """One word under many keys against the enumerated segmentations."""
    path = queries.tokenizer_file("piece_bpe_32k.model")
    vocabulary: PieceVocabulary = load_lattices(path, 0.5).vocabulary

    def cuts(text):
        if not text:
            yield ()
        for k in range(1, len(text) + 1):
            if text[:k] in vocabulary.ids:
                for rest in cuts(text[k:]):
                    yield (vocabulary.ids[text[:k]], *rest)

    weights = {c: math.exp(sum(vocabulary.log_prob[i] for i in c)) for c in cuts(" that")}
    n = 20_000
    docs = spark.range(n).selectExpr("id AS doc_id", "' that' AS text")
    seen = Counter(tuple(r.pieces) for r in sample_pieces(docs, path, sharpness=0.5).collect())
    assert len(weights) > 5 and set(seen) <= set(weights)
    for cut, w in weights.items():
        share = w / sum(weights.values())
        assert abs(seen[cut] / n - share) < 5 * math.sqrt(share / n) + 1e-3
