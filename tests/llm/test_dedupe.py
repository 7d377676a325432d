"""Line, passage and near-duplicate removal against brute force."""

import random

from skyledger.llm.lines import remove_repeated_lines
from skyledger.llm.similarity import keep_one_of_each_class, least_agreement, similar_documents
from skyledger.llm.substrings import remove_repeated_passages


def brute_force_passages(docs, window):
    seen, kept = set(), {}
    for doc_id, text in sorted(docs):
        words = text.split(" ") if text else []
        covered = set()
        for i in range(len(words) - window + 1):
            piece = tuple(words[i : i + window])
            if piece in seen:
                covered.update(range(i, i + window))
            seen.add(piece)
        kept[doc_id] = " ".join(w for i, w in enumerate(words) if i not in covered)
    return kept


def random_texts(count, length, vocabulary, seed=3):
    random.seed(seed)
    texts = [" ".join(random.choice(vocabulary) for _ in range(random.randint(0, length))) for _ in range(count)]
    for _ in range(count):  # passages shared between texts
        source, target = random.choice(texts).split(" "), random.randrange(count)
        at = random.randint(0, len(source))
        texts[target] = (texts[target] + " " + " ".join(source[at : at + 40])).strip()
    return list(enumerate(texts))


def test_passages_equal_brute_force(documents):
    docs = random_texts(60, 80, ["a", "b", "cc"]) + [(100, "a b " * 500 + "end")]
    for window in (1, 6, 20):
        found = {r["doc_id"]: r for r in remove_repeated_passages(documents(*docs), window).collect()}
        expected = brute_force_passages(docs, window)
        assert {i: r["text"] for i, r in found.items()} == expected
        assert all(r["n_words"] - r["n_removed"] == len(r["text"].split()) for r in found.values())


def test_passages_odd_rows(documents):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, None), (2, ""), (3, text), (3, text), (4, text.replace(" ", "\n\t")), (None, text), (5, "é x")]
    found = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"], r["text"]) for r in remove_repeated_passages(documents(*rows)).collect())
    assert found == [(0, 30, 0, text), (1, 0, 0, ""), (2, 0, 0, ""), (3, 30, 0, text), (3, 30, 0, text), (4, 30, 30, ""), (5, 1, 0, "é x")]
    assert remove_repeated_passages(documents()).collect() == []


def brute_force_lines(docs, run):
    seen, kept = set(), {}
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" ")]
        removed = set()
        for i in range(len(filled) - run + 1):
            piece = tuple(lines[j].strip(" ") for j in filled[i : i + run])
            if piece in seen:
                removed.update(filled[i : i + run])
            seen.add(piece)
        kept[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in removed)
    return kept


def test_lines_equal_brute_force(documents):
    docs = [(i, t.replace(" ", "\n")) for i, t in random_texts(50, 30, ["a", "b", "c", "d", "", " e"])]
    for run in (1, 2, 4):
        found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(*docs), run).collect()}
        assert found == brute_force_lines(docs, run)


def test_lines_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, "a\nb"), (3, "a\nb"), (4, " a\n\nb\nc"), (None, "a\nb")]
    result = remove_repeated_lines(documents(*rows))
    assert result.columns == ["doc_id", "text", "node", "n_lines", "n_removed"]
    found = sorted((r["doc_id"] or 0, r["text"], r["n_removed"]) for r in result.where("text IS NOT NULL").collect())
    assert found == [(0, "a\nb", 0), (2, "", 0), (3, "a\nb", 0), (3, "a\nb", 0), (4, "\nc", 2)]
    assert remove_repeated_lines(documents()).collect() == []


def test_lines_are_removed_only_from_the_text_that_repeats_them(documents):
    rows = [(1, "a\nb"), (2, "a\nb\nc"), (2, "d\ne\nf")]
    assert sorted(r["text"] for r in remove_repeated_lines(documents(*rows)).collect()) == ["a\nb", "c", "d\ne\nf"]


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_copies(seed=5):
    random.seed(seed)
    docs = []
    for _ in range(12):
        base = [random.choice("abcdefghijklmnopqrstuvwxyz") * random.randint(1, 3) for _ in range(random.choice((3, 40, 150)))]
        for _ in range(random.randint(1, 9)):
            text = list(base)
            for _ in range(random.randint(0, 3)):
                text[random.randrange(len(text))] = random.choice("xyz") * 4
            docs.append((len(docs), " ".join(text)))
    return docs


def test_similar_documents_equal_brute_force(documents):
    docs = near_copies()
    sets = {i: shingles(t) for i, t in docs}
    links = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    classes = {}
    for i in sets:
        group, todo = {i}, [i]
        while todo:
            todo = [j for k in todo for j in links[k] if j not in group and not group.add(j)]
        classes[i] = min(group)
    assert 15 < sum(map(bool, links.values())) < len(docs)
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_documents(documents(*docs)).collect()}
    assert found == {i: (classes[i], len(links[i])) for i in sets}


def test_large_groups_are_split_into_blocks(documents, monkeypatch):
    """The result doesn't depend on how many work units a group is cut into."""
    docs = documents(*near_copies(seed=8))
    whole = sorted(map(tuple, similar_documents(docs).collect()))
    monkeypatch.setattr("skyledger.llm.similarity.BLOCK_SHINGLES", 60)
    monkeypatch.setattr("skyledger.llm.similarity.BLOCK_SIGNATURES", 2)
    assert sorted(map(tuple, similar_documents(docs).collect())) == whole


def test_similar_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, "..."), (4, "One two"), (5, "one, two"), (6, "one"), (None, "one two")]
    found = sorted(((r["doc_id"] or 0, r["class_id"] or 0, r["n_links"]) for r in similar_documents(documents(*rows)).collect()))
    assert found == [(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 1), (5, 4, 1), (6, 6, 0)]
    assert similar_documents(documents()).collect() == []
    kept = keep_one_of_each_class(documents(*rows))
    assert kept.columns == ["doc_id", "text", "node", "n_removed"]
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6]


def test_texts_that_share_a_doc_id_are_each_compared(documents):
    base, other = ([f"{c}{i}" for i in range(60)] for c in "ab")
    near = lambda words: " ".join([*words[:-1], "end"])
    rows = [(1, " ".join(base)), (1, " ".join(other)), (1, ""), (2, near(base)), (3, near(other)), (3, "alone here"), (4, near(near(base).split()))]
    found = sorted((r["doc_id"], r["class_id"], r["copy_of"], r["n_links"]) for r in similar_documents(documents(*rows)).collect())
    assert found == [(1, 1, 1, 0), (1, 1, 1, 1), (1, 1, 1, 2), (2, 1, 2, 2), (3, 1, 3, 1), (3, 3, 3, 0), (4, 1, 2, 2)]
    kept = sorted((r["doc_id"], r["text"]) for r in keep_one_of_each_class(documents(*rows)).collect())
    assert kept == sorted([(1, " ".join(base)), (1, " ".join(other)), (1, ""), (3, "alone here")])


def test_pruning_keeps_pairs_at_the_threshold():
    """A pair whose similarity is the threshold passes the first step far more often than not."""
    need = least_agreement(0.8, 1e-4)
    assert list(need) == [16, 32, 48, 64, 80, 96]
    assert all(0.3 * n < least < 0.72 * n for n, least in need.items())
