"""Text operators against brute-force versions on small tables. All texts are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cardrisk.llm import decontaminate, lines, mixing, passages, personal_data, quotations, secrets, simhash, terms, toxicity

SCHEMA = "doc_id long, text string, source string, fingerprint string"


@pytest.fixture(scope="module")
def texts():
    random.seed(5)
    vocabulary = [f"word{k}" for k in range(60)]
    made = [" ".join(random.choices(vocabulary, k=random.randint(1, 60))) for _ in range(30)]
    near = [t + " extra" for t in made[:8]]
    return [*made, *near, made[0], made[0], "", " \n ", None, "The\nThe\nother line", "word1 " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, f"s{k % 3}", None) for k, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, texts):
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: (prints[k], group[k]) for k in range(len(texts))}


def test_fingerprint_takes_the_majority_of_shingle_bits():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d e")]
    bits = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > 3)
    assert simhash.fingerprint("A b\tc d\ne") == bits
    assert simhash.fingerprint(None) == simhash.fingerprint("  ") == 0


def test_repeated_lines_match_all_pairs(docs, texts):
    every = [(k, n, set(s.lower().split())) for k, t in enumerate(texts) for n, s in enumerate((t or "").split("\n")) if s.split()]
    expected = {
        (k, n) for i, (k, n, s) in enumerate(every) if any(len(s & o) >= 0.8 * len(s | o) for _, _, o in every[:i])
    }
    found = lines.repeated_lines(docs).where("first_id is not null").collect()
    assert {(r.id, r.line) for r in found} == expected
    left = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert left[len(texts) - 2] == "The\nother line" and left[30 + 8] == ""


def test_contamination_matches_every_window(spark, docs, texts):
    items = [(0, " ".join(texts[3].split()[:14])), (1, "other line"), (2, None), (3, "absent words only")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r.n_items) for r in decontaminate.contamination(docs, benchmark, block_words=5).collect()}
    for k, text in enumerate(texts):
        words, hit, hits = decontaminate.words_of(text), set(), set()
        for item, quote in items:
            quoted = decontaminate.words_of(quote)
            for i in range(max(1, len(quoted) - 9)) if quoted else ():
                window = quoted[i : i + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        hits.add(item)
        assert found[k] == (len(hit), len(hits))


def test_disguised_personal_data_maps_back_to_the_source():
    text = "é mail jane (at) mail [dot] org, call +4 four nine one two three four five six seven eight, or a.b@c.de"
    plain, spans = personal_data.all_spans(text)
    assert [text[a:b] for _, a, b in plain] == ["a.b@c.de"]
    assert "jane (at) mail [dot] org" in [text[a:b] for _, a, b in spans]
    assert personal_data.all_spans("we met at noon near one dot") == ([], [])
    assert personal_data.all_spans(None) == ([], [])


@pytest.mark.parametrize(
    ("kind", "hidden"),
    [
        ("email", "j\N{CYRILLIC SMALL LETTER O}hn.smith@example.com"),
        ("phone", "+49 170 1234 five six seven"),
        ("email", "jane (at) mail dot org"),
        ("email", "jane@mail dot org"),
        ("email", "jane at mail [dot] org"),
        ("email", "jane dot doe at mail dot example.org"),
        ("ip", "192 dot 168 dot 0 dot 1"),
    ],
)
def test_partly_disguised_personal_data_is_found_whole(kind, hidden):
    # Invented identifiers.
    text = f"Ask for {hidden}, please"
    assert (kind, 8, 8 + len(hidden)) in personal_data.all_spans(text)[1]
    assert personal_data.mask_personal_data(text) == f"Ask for [{kind}], please"


def test_prose_with_at_and_dot_is_no_address():
    assert personal_data.all_spans("look at example.com, the server at 10 dot 5 or one dot") == ([], [])


def test_repeated_passages_stay_only_where_they_came_first(spark):
    passage = "First we walked along the river bank. Then we crossed the old stone bridge slowly. After that the rain began to fall on us."
    rows = [(1, "Intro one. " + passage), (2, passage + " Own ending."), (3, None), (4, "Short. Short. Short.")]
    found = {r.doc_id: r.text for r in passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "Own ending.", 3: None, 4: rows[3][1]}


def test_passages_without_full_stops_are_found_inside_sentences():
    random.seed(8)
    for _ in range(200):
        passage, *around = ([f"w{random.randrange(5000)}" for _ in range(50)] for _ in range(5))
        one, two = (" ".join(a + passage + b) for a, b in (around[:2], around[2:]))
        found = [set(passages.Sentences(pa.array([t])).spans(passages.MIN_SENTENCES, passages.MIN_WORDS)[1]) for t in (one, two)]
        assert found[0] & found[1]


def pieces_of(text):
    """Sentences, and pieces of long ones, as (start, end) of their text; restated word by word."""
    words = [m.span() for m in re.finditer(r"[^ \t-\r]+", text)]
    cuts, begin = {0}, 0
    for k in range(1, len(words) + 1):
        before = text[words[k - 1][0] : words[k - 1][1]]
        if k == len(words) or "\n" in text[words[k - 1][1] : words[k][0]] or before[-1] in ".!?,;:" or before[-1].islower() and text[words[k][0]].isupper():
            order = [xxhash.xxh3_64_intdigest(text[a:b].lower()) for a, b in words[begin:k]]
            cuts |= {begin + w + order[w : w + 8].index(min(order[w : w + 8])) for w in range(len(order) - 7)} | {k}
            begin = k
    cuts = sorted(cuts)
    return [(words[a][0], words[b - 1][1]) for a, b in itertools.pairwise(cuts)]


def test_repeated_passages_match_a_search_text_by_text(spark):
    random.seed(11)
    vocabulary = [f"{c}{k}{end}" for k in range(40) for c in "aB" for end in ("x", "x", "x", ".", ",")]
    passages_ = [" ".join(random.choices(vocabulary, k=60)) for _ in range(6)]
    made = [" ".join(random.choices(vocabulary, k=random.randint(0, 80)) + [random.choice(["", "\n", " \t"]) + random.choice(passages_)] * (k % 3)) for k in range(60)]
    made += [made[3], made[4].upper(), "", None, "one two", " \n ", "word " * 3000]
    seen, expected = set(), {}
    for k, text in enumerate(made):
        parts = pieces_of(text) if text and text.split() else []
        gone = set()
        for a in range(len(parts)):
            b = next((b for b in range(a + 3, len(parts) + 1) if len(text[parts[a][0] : parts[b - 1][1]].split()) >= 20), None)
            if b:
                span = tuple(text[parts[a][0] : parts[b - 1][1]].lower().split())
                gone |= set(range(a, b)) if span in seen else set()
                seen.add(span)
        left = text
        for start, end in (parts[k] for k in sorted(gone, reverse=True)):
            left = left[:start] + left[end:]
        expected[k] = (left.strip() if gone else text, len(gone))
    table = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.text, r.n_removed) for r in passages.remove_repeated_passages(table).collect()}
    assert found == expected and sum(n > 0 for _, n in expected.values()) > 20


def test_rare_domains_reach_their_shares(spark):
    rows = [(100, [0.97, 0.03] if k % 1000 == 0 else [0.0, 1.0]) for k in range(5000)]
    table = spark.createDataFrame(rows, "tokens long, p array<double>")
    slopes, shares = mixing.fit_rates(table, np.array([0.02, 0.98]))
    assert abs(shares[0] - 0.02) < mixing.TOLERANCE
    p = np.array([p for _, p in rows])
    assert np.allclose(mixing.rates(p, slopes)[0] @ p / len(p), shares)
    # No text belongs to the first domain, so its target can't be reached.
    slopes, shares = mixing.fit_rates(table.where("p[0] = 0"), np.array([0.02, 0.98]))
    assert shares[0] == 0 and mixing.rates(np.array([[0.0, 1.0]]), slopes)[0] <= 1.001


def test_rates_stay_nonnegative_where_a_domain_almost_goes(spark):
    rng = np.random.default_rng(4)
    p = rng.dirichlet([0.2, 0.3, 0.1], size=4000)
    tokens = rng.integers(0, 500, len(p))
    target = np.array([0.03, 0.95, 0.02])
    table = spark.createDataFrame([(int(n), row) for n, row in zip(tokens, p.tolist(), strict=True)], "tokens long, p array<double>")
    slopes, shares = mixing.fit_rates(table, target)
    rate = mixing.rates(p, slopes)[0]
    assert rate.min() == 0 and np.allclose((tokens * rate) @ p / tokens.sum(), shares)
    assert np.abs(shares - target).max() < mixing.TOLERANCE


def test_quotations_link_replies_in_order(spark):
    rows = [("m", 1, "Hello all"), ("m", 2, "> hello  all\nHi"), ("m", 3, "> > Hello all\n> Hi\nBye"), ("m", 4, "> unknown\nx"), ("m", 5, None)]
    found = quotations.link_quotations(spark.createDataFrame(rows, "box string, n long, text string"), "box", "n").orderBy("n").collect()
    assert [(r.text, r.reply_to, r.conversation, r.depth) for r in found] == [
        ("Hello all", None, 1, 0), ("Hi", 1, 1, 1), ("Bye", 2, 1, 2), ("x", None, 4, 0), ("", None, 5, 0)
    ]


def test_quotes_of_single_paragraphs_link(spark):
    # Invented messages.
    rows = [
        ("m", 1, "First point.\n\nSecond point\ngoes on.\n\nThird point."),
        ("m", 2, "Another subject."),
        ("m", 3, "> Second point\n> goes on.\n\nAgreed."),
        ("m", 4, "> First point.\nYes.\n> \n> Third point.\nNo."),
    ]
    found = quotations.link_quotations(spark.createDataFrame(rows, "box string, n long, text string"), "box", "n").orderBy("n").collect()
    assert [(r.reply_to, r.conversation, r.n_linked) for r in found] == [(None, 1, 0), (None, 2, 0), (1, 1, 1), (1, 1, 2)]
    assert found[3].text == "Yes.\nNo."


def test_secrets_have_code_point_offsets_and_owners(spark):
    # Invented credentials.
    rows = [(k, "é😀 password = 'Abcdefgh12345' deadbeefdeadbeef", f"s{k}") for k in range(3)] + [(9, "token: Zyxwvut98765q", "s1"), (10, None, None)]
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0].spans == "assign:3:28,hex:30:46" and (found[0].n_copied, found[0].n_live) == (2, 0)
    assert (found[9].n_assign, found[9].n_live) == (1, 1) and found[10].spans == ""


def test_secrets_in_many_documents_of_one_source_are_copied(spark):
    # Invented credentials.
    rows = [(k, "token: Zyxwvut98765q", "s") for k in range(20)] + [(30 + k, "token: Qwertzu45678b", "s") for k in range(2)]
    found = {r.doc_id: (r.n_copied, r.n_live) for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {k: (1, 0) for k in range(20)} | {30: (0, 1), 31: (0, 1)}


def test_terms_of_texts_with_a_common_header_are_chosen(spark):
    header = "archive of letters " * 15
    rows = [(f"{header} number{k} {'dreadfool' if k % 2 else 'pleasant'}", k % 2) for k in range(40)]
    found = terms.telling_terms(spark.createDataFrame(rows, "text string, toxic int"), "toxic", 10)
    assert any("dreadfool".startswith(t.rstrip("*")) for t in found)


def test_toxicity_finds_held_out_documents(spark):
    random.seed(3)
    rows = [(k, " ".join(random.choices("sun moon star sea tree road".split(), k=20)) + (" dreadfool" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_documents(table.drop("toxic"), table.drop("text")).join(table, "doc_id").where("held_out")
    assert found.count() > 20 and found.where("predicted != toxic").isEmpty()


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).isEmpty() and lines.line_report(none).isEmpty()
    assert passages.remove_repeated_passages(none).isEmpty() and secrets.find_secrets(none).isEmpty()


def test_very_long_texts_take_seconds(spark):
    made = ["1" * 1_000_000, "a" * 1_000_000 + "@ x@y.org", "dot" + " " * 1_000_000 + "(at)", "0123456789abcdef " * 50_000]
    table = spark.createDataFrame([(k, t, "s", None) for k, t in enumerate(made)], SCHEMA)
    found = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    assert [found[k].n_email for k in range(4)] == [0, 1, 0, 0]
    hexes = {r.doc_id: r for r in secrets.find_secrets(table).collect()}[3]
    assert hexes.n_hex == 50_000 and hexes.spans.endswith(f"hex:{17 * 49_999}:{17 * 49_999 + 16}")


def test_addresses_match_the_plain_pattern():
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    random.seed(8)
    for _ in range(20_000):
        text = "".join(random.choices("a.@-_ ", k=random.randint(1, 25)))
        assert list(personal_data._emails(text)) == [m.span() for m in personal_data.re.finditer(pattern, text)]


def test_columns_with_clashing_names_stay(spark, docs):
    clashing = docs.withColumns({"_covered": F.lit(1), "_span_id": F.lit(2), "mix_note": F.lit("kept"), "mix_rate": F.lit(0)})
    left = passages.remove_repeated_passages(clashing)
    assert left.count() == docs.count() and {"_covered", "_span_id", "mix_note"} <= set(left.columns)
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(30)], "doc_id long, quality int, toxic int")
    mixed = mixing.mix(clashing, labels, mixing.label_quality(), {"high_quality": 0.5, "low_quality": 0.5})
    assert mixed.count() == docs.count() and {r.mix_note for r in mixed.collect()} == {"kept"}
