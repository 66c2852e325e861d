"""SimHash fingerprints, filling in the middle and token alignment against plain Python."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dwell.llm.alignment import align_tokens, judge_links
from dwell.llm.fill_in_middle import MultibyteIndex, fill_in_middle, restored
from dwell.llm.simhash import fingerprint, fingerprint_links, simhash_duplicates

# The extra columns clash with names that the operators return or use themselves.
DOCS = "doc_id long, text string, block string, print string, n string, output string, component_id string"


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "x", "x", "x", "x", "x") for i, text in rows], DOCS)


def plain_fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """The least id that each row reaches; ``prints`` lists (id, fingerprint)."""
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius:
                parent[root(i)] = root(j)
    ids = defaultdict(list)
    for i, (key, _) in enumerate(prints):
        if key is not None:
            ids[root(i)].append(key)
    return [min(ids[root(i)], default=None) for i in range(len(prints))]


def texts(rng):
    """Made-up texts of common syllables, with copies, small edits and odd ones."""
    def prose(words):
        return " ".join("".join(rng.choices(["an", "ti", "é", "bo", "Re", "日", "x"], k=rng.randint(1, 4))) for _ in range(words))

    base = [prose(rng.randint(1, 300)) for _ in range(30)]
    near = [re.sub(r"\S+$", "ende", base[i % 5]) for i in range(20)]
    odd = [None, "", " \t\n", "one", "ONE", "a b", "\x1c\x85 ", "é" * 70, "a▁b", "<s>hi</s> <|endoftext|>", "x<P>y",
           "word " * 4000, "😀 b 😀", "a\x00b", "  lead and  double  ", "ﬁ　é"]
    return base + near + base[:4] * 2 + odd


@pytest.fixture(scope="module")
def rows():
    made = texts(random.Random(8))
    return [*enumerate(made, 100), (None, made[0]), (None, "nobody else has these words at all"), (100, made[1])]


def test_fingerprints_and_components_equal_brute_force(spark, rows):
    prints = [(i, plain_fingerprint(text)) for i, text in rows]
    assert all(fingerprint((text or "").encode()) == value for (_, text), (_, value) in zip(rows, prints))
    expected = Counter((i, f"{value:016x}", least) for (i, value), least in zip(prints, plain_components(prints, 2)))
    assert Counter(map(tuple, simhash_duplicates(frame(spark, rows)).collect())) == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_connect_what_lies_within_the_radius(spark, radius):
    rng = random.Random(radius)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(8):
            prints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"), radius).collect()
    assert all(((a ^ b) & 2**64 - 1).bit_count() <= radius for a, b in links)
    component = {p: p for p in signed}
    for _ in signed:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert [component[p] for p in signed] == plain_components([(p, p & 2**64 - 1) for p in signed], radius)


def test_links_grow_in_proportion(spark):
    """Twice as many fingerprints around one value give about twice as many links, not four times."""
    def links(count):
        near = sorted({1 << a | 1 << b for a in range(62) for b in range(a)})[:count]
        return fingerprint_links(spark.createDataFrame([(p,) for p in near], "print long"), 2).count()

    assert links(1600) <= 3 * links(800)


def plain_middle(key, text):
    """n, form, prefix and middle in code points, and the output, by regular expressions on characters."""
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    first, second = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), form, len(prefix), len(middle), output


def test_middles_equal_plain_python_and_restore_the_text(spark, rows):
    made = fill_in_middle(frame(spark, rows)).withColumn("text", restored(F.col("output"), F.col("form")))
    got = Counter((*row,) for row in made.collect())
    assert got == Counter((i, *plain_middle(i, text), text or "") for i, text in rows)
    assert {form for _, _, form, *_ in got} == {"plain", "psm", "spm"}


def test_cuts_between_characters_restore_the_text(spark, rows):
    made = fill_in_middle(frame(spark, rows), seed=7, unit="character", plain_percent=0, spm_percent=50)
    got = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", restored(F.col("output"), F.col("form"))).collect()
    assert Counter((r[0], r[1], r[5]) for r in got) == Counter((i, len(text or ""), text or "") for i, text in rows)
    assert all(r.prefix_chars + r.middle_chars <= r.n for r in got if r.form != "plain")
    assert {r.form for r in got if r.n} == {"psm", "spm", "plain"}  # plain: the text that holds a marker


def test_multibyte_index_converts_both_ways():
    text = "aé日b😀c" * 3
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    in_chars = np.arange(len(text) + 1)
    in_bytes = np.array([len(text[:i].encode()) for i in in_chars])
    assert index.n_chars == len(text)
    assert (index.to_bytes(in_chars) == in_bytes).all() and (index.to_chars(in_bytes) == in_chars).all()


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_tokens(vocabularies):
    """Encoders by each vocabulary's own library, and the bytes of an id."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    byte_level = Tokenizer.from_file(vocabularies[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    # The byte-level entry of each byte, found by encoding; single bytes of a character decode to nothing readable.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    characters = {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in own)}
    byte_of = {c: b for b, c in characters.items()}
    assert ByteLevel().decode(["Ġa"]) == " a"
    return ((lambda text: byte_level.encode(" " + text, add_special_tokens=False).ids,
             lambda i: bytes(byte_of[c] for c in byte_level.id_to_token(i))),
            (pieces.encode, lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
             else pieces.id_to_piece(i).replace("▁", " ").encode()))


def plain_alignment(text, sides):
    """Ids per side, the groups written out, and the links, by walking over byte offsets."""
    ranges = []
    for encode, spell in sides:
        at, found = 0, []
        for i in encode(text) if text else []:
            found.append((i, at, at := at + len(spell(i))))
        if text and b"".join(spell(i) for i, _, _ in found) != (" " + text).encode():
            return [], [], "", []
        ranges.append(found)
    a, b = ranges
    cuts = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = [([], []) for _ in cuts]
    for side, found in enumerate(ranges):
        k = 0
        for i, _, end in found:
            while end > cuts[k]:
                k += 1
            groups[k][side].append(str(i))
    links, low = [], 0
    for i, start, end in a:
        while b[low][2] <= start:
            low += 1
        k = low
        while k < len(b) and b[k][1] < end:
            links.append((i, b[k][0]))
            k += 1
    return a, b, ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups), links


def plain_judgement(texts_, sides):
    """n_a, n_b, n_groups, n_links, groups, n_best and count_sum of each text."""
    aligned = [plain_alignment(text, sides) for text in texts_]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(len(a), len(b), len(groups.split(";")) if groups else 0, len(links), groups,
             sum(counts[pair] == best[pair[0]] for pair in links), sum(counts[pair] for pair in links))
            for a, b, groups, links in aligned]


@pytest.mark.parametrize("block_links", [1, 3000, 10**7])
def test_alignment_equals_plain_python(spark, rows, vocabularies, monkeypatch, block_links):
    monkeypatch.setattr("dwell.llm.alignment.BLOCK_LINKS", block_links)
    expected = plain_judgement([text for _, text in rows], plain_tokens(vocabularies))
    got = judge_links(align_tokens(frame(spark, rows), *vocabularies)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect()
    assert Counter(map(tuple, got)) == Counter((i, *values) for (i, _), values in zip(rows, expected))
    assert any(values[0] == 0 for (_, text), values in zip(rows, expected) if text)  # a text that a side can't spell


def test_empty_tables_give_no_rows(spark, vocabularies):
    nothing = frame(spark, [])
    assert simhash_duplicates(nothing).count() == fill_in_middle(nothing).count() == 0
    assert judge_links(align_tokens(nothing, *vocabularies)).count() == 0
