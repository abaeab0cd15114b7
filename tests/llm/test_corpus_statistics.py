"""Exact copies, token links and collocations against brute force. All texts are made up for the tests."""

import collections
import hashlib
import itertools
import os
import random
import re

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardrisk.llm import alignment, common, copies, phrases

SCHEMA = "doc_id long, text string, lang string, rank string, `group` int, Copies string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["the", "The", "of", "new", "york", "naïve", "ÉCOLE", "x1", "thonering", "<|endoftext|>", "中文", "🙂"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) + rng.choice(["", ".", "\n", "!?"]) for _ in range(60)]
    texts += ["New York, new york. NEW\tYORK " * 4, "a" * 30000, "two  spaces", " edge ", "", None, "▁", "İstanbul"]
    texts += [texts[0].upper(), texts[1], texts[1], "", "of the " * 4000]
    made = [(k, t, rng.choice(["en", "de", None]), "r", 1, None) for k, t in enumerate(texts)]
    return [*made, made[3], (None, texts[5], "en", "r", 1, None), (None, "only without an id", "en", "r", 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, F.col("text"), F.col("doc_id"))


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("held_bytes", [300, copies.HELD_BYTES])
def test_one_of_equal_texts_stays(docs, rows, keep, held_bytes):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[lower(r[1])].append(r[0])
    owner = {t: (min if keep == "smallest" else max)((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = sorted(
        ((i, owner[t], len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids), key=str
    )
    found = copies.exact_copies(docs, keep=keep, held_bytes=held_bytes).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == expected
    # Exactly one row of each text stays, also where rows share the id.
    assert collections.Counter(r.text_sha256 for r in found if r.kept) == {hashlib.sha256(t.encode()).hexdigest(): 1 for t in groups}
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_without_copies_keeps_all_columns(docs, rows):
    left = copies.without_copies(docs)
    assert left.columns == docs.columns
    first = {}
    for r in rows:
        if r[0] is not None:
            first.setdefault(lower(r[1]), r[0])
    assert {r.doc_id for r in left.collect()} == {*first.values(), None}


def test_trie_splits_shared_beginnings():
    rng = random.Random(2)
    texts = {bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(500)}
    trie = copies.Trie()
    for t in [*texts, *texts]:
        end = trie.end_of(t)
        end.value = [t]
    assert sorted(trie.texts()) == sorted((t, [t]) for t in texts)


def token_bytes(folder):
    """Each token's bytes, read from the two vocabularies in the way their libraries document it."""
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    visible = [k for k in range(256) if chr(k).isprintable() and k not in (32, 160, 173)]
    spelled = {chr(k): k for k in visible} | {chr(256 + n): k for n, k in enumerate(k for k in range(256) if k not in visible)}
    of_a = {k: bytes(spelled[c] for c in t) for t, k in a.get_vocab().items()}
    pieces = map(b.id_to_piece, range(b.get_piece_size()))
    of_b = [bytes.fromhex(p[3:5]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
    return a, b, of_a, of_b


def test_token_links_match_all_overlaps(docs, rows):
    a, b, of_a, of_b = token_bytes(os.environ["TOKENIZER_DIR"])
    aligned = []
    for r in rows:
        text = r[1] or ""
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if any(b"".join(of[k] for k in found) != (" " + text).encode() for found, of in zip(ids, (of_a, of_b))):
            ids = ([], [])
        ends = [list(itertools.accumulate((len(of[k]) for k in found), initial=0)) for found, of in zip(ids, (of_a, of_b))]
        shared = sorted(set(ends[0]) & set(ends[1]))
        parts = [[found[e.index(s) : e.index(t)] for found, e in zip(ids, ends)] for s, t in zip(shared, shared[1:])]
        links, j = [], 0
        for i, k in enumerate(ids[0]):
            while ends[1][j + 1] <= ends[0][i]:
                j += 1
            links += [(k, ids[1][m]) for m in itertools.takewhile(lambda m: m < len(ids[1]) and ends[1][m] < ends[0][i + 1], itertools.count(j))]
        aligned.append((r[0], len(ids[0]), len(ids[1]), links, ";".join("|".join(",".join(map(str, p)) for p in part) for part in parts)))
    count = collections.Counter(link for r in aligned for link in r[3])
    most = collections.Counter()
    for (_, k), n in count.items():
        most[k] = max(most[k], n)
    expected = [
        (i, n_a, n_b, groups.count(";") + 1 if groups else 0, len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for i, n_a, n_b, links, groups in aligned
    ]
    assert sorted(map(tuple, alignment.token_links(docs).collect()), key=str) == sorted(expected, key=str)
    assert {r[1:3] for r in expected if r[7] == ""} == {(0, 0)} and sum(r[7] == "" for r in expected) >= 3
    spelled = alignment.token_groups(docs).collect()
    assert sorted(map(tuple, spelled), key=str) == sorted(((r[0], r[4]) for r in aligned), key=str)


def test_stored_blocks_are_read_in_small_parts(spark, monkeypatch):
    """A task holds as many rows as a row group has, so long files must not be a single group."""
    tables = []
    monkeypatch.setattr(alignment, "stored", lambda *args, **options: tables.append(common.stored(*args, **options)) or tables[-1])
    monkeypatch.setattr(alignment, "STORED_BLOCKS", alignment.STORED_BLOCKS | {"parquet.block.size": 1 << 10})
    monkeypatch.setattr(alignment, "TEXTS_IN_ROW", 1)
    docs = spark.range(450).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("text of"), "id").alias("text")).coalesce(1)
    assert alignment.token_links(docs).count() == 450
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in tables[0].inputFiles()]
    assert max(f.row_group(k).num_rows for f in files for k in range(f.num_row_groups)) <= 200


def test_very_long_white_space_is_tokenised():
    known = alignment.Vocabularies(*alignment._files(None, alignment.BYTE_LEVEL, alignment.PIECES))
    a, b = known.encode("x" + " " * 1_200_000 + "y")
    assert known.length_a[a].sum() == known.length_b[b].sum() == 1_200_003


def collocations_by_hand(rows, per_lang, min_count, max_words=3):
    count, total = collections.Counter(), collections.Counter()
    for r in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", lower(r[1])):
            words = re.findall(r"[^ \t]+", piece)
            total[r[2] or "und"] += len(words)
            count.update((r[2] or "und", *words[k : k + n]) for n in range(1, max_words + 1) for k in range(len(words) - n + 1))
    frequent = {p: a for p, a in count.items() if len(p) > 2 and a >= min_count}
    found = collections.defaultdict(list)
    for (lang, *words), a in frequent.items():
        longer = [b for (other, *w), b in frequent.items() if other == lang and len(w) > len(words) and any(w[k : k + len(words)] == words for k in range(len(w)))]
        if not any(100 * b >= 50 * a for b in longer):
            cuts = [(count[(lang, *words[:k])], count[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((1_000_000 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (lang, k, p.decode(), -a, x, y, total[lang], -score) for lang in found for k, (score, a, p, x, y) in enumerate(sorted(found[lang])[:per_lang], 1)
    ]


@pytest.mark.parametrize(("per_lang", "held", "max_words"), [(2000, 50, 3), (7, phrases.HELD_PHRASES, 3), (2000, 50, 4)])
def test_collocations_match_all_phrases(docs, rows, per_lang, held, max_words):
    found = phrases.collocations(docs, per_lang, min_count=3, held=held, max_words=max_words).collect()
    assert sorted(map(tuple, found)) == sorted(collocations_by_hand(rows, per_lang, 3, max_words))


def test_frequent_beginnings_get_containers_of_their_own(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 20)
    trie, plain = phrases.PhraseTrie(2, 10**6), collections.Counter()
    trie.next_burst = 20
    trie.word_ids([("en", b"w%d" % k) for k in range(50)])
    rng = random.Random(4)
    for _ in range(30):
        batch = collections.Counter((rng.choice([0, 0, 0, rng.randrange(50)]), rng.randrange(50)) for _ in range(40))
        plain.update(batch)
        keys = sorted(batch)
        trie.add(phrases.np.array([a << trie.bits | b for a, b in keys]), phrases.np.array([batch[k] for k in keys]))
    assert 0 in trie.own
    found = collections.Counter()
    for run in trie.runs(everything=True):
        assert run["prefix"].to_pylist() == sorted(run["prefix"].to_pylist())
        found.update(dict(zip(run["prefix"].to_pylist(), run["n"].to_pylist())))
    assert found == {f"w{a} w{b}": n for (a, b), n in plain.items()}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert copies.exact_copies(none).count() == alignment.token_links(none).count() == phrases.collocations(none).count() == 0
