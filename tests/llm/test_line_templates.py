import math
import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_words,
    generate_text,
    write_tables,
)
from tests.support import assert_rows, final_plan
from trialtide.llm import jobs
from trialtide.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    recurring_lines,
)

TREE = TemplateTreeConfig(min_documents=3)


def test_templates_mask_variable_fields_without_merging_dissimilar_lines(table):
    # The names and email addresses are synthetic.
    texts = [
        "\n".join(
            [
                f"Posted by {name} in the news forum",
                f"  Page {number}\tof  12\r",
                f"Write to {name}@example.org",
                f"Posted by {generate_text(number, 5)}",
                f"{number} {number + 1} {number + 2}",
                "1 2 3",
                "Only twice" if number < 2 else "",
                *[f"Refrain of {name}"] * 3,
            ]
        )
        for number, name in zip((0, 1, 20), ("ada", "bo", "cy"))
    ]
    result = recurring_lines(table(enumerate(texts), DOCUMENTS_SCHEMA), TREE)
    templates = {
        0: "Posted by <*> in the news forum",
        1: "Page <*> of <*>",
        2: "Write to <*>",
        5: "1 2 3",
    }
    assert_rows(
        result.select("id", "line_no", "template", "n_documents", "is_first"),
        [
            (doc_id, *line, 3, doc_id == 0)
            for doc_id in range(3)
            for line in templates.items()
        ]
        + [(1, 4, "1 2 3", 3, False)],
    )


def test_edge_case_rows_preserve_other_lines_and_columns(table, tiny_tasks):
    footer = "All rights reserved."
    long_line = generate_text(1, 30_000)
    many_lines = "\n".join(generate_text(seed, 8) for seed in range(5000))
    rows = [
        (1, f"first\n\n{footer}\n  last \n{long_line}", "kept", "old"),
        (2, f"{footer}\n{long_line}", None, None),
        (None, f"{footer}\n{many_lines}\n{long_line}", None, None),
        *[(3, "one row given three times", None, None)] * 3,
        (3, f"same id\n{footer}", None, None),
        (4, None, None, None),
        (5, "", None, None),
    ]
    docs = table(rows, f"{DOCUMENTS_SCHEMA}, lines string, n_dropped string")
    result = drop_recurring_lines(docs, TREE)
    assert result.columns == ["doc_id", "text", "lines", "n_dropped", "n_lines"]
    assert_rows(
        result,
        [
            (1, "first\n\n  last ", "kept", 2, 5),
            (2, "", None, 2, 2),
            (None, many_lines, None, 2, 5002),
            *[(3, "one row given three times", None, 0, 1)] * 3,
            (3, "same id", None, 1, 2),
            (4, None, None, 0, 0),
            (5, "", None, 0, 1),
        ],
    )
    assert "Python" not in final_plan(result)


def test_keep_first_preserves_recurring_line_in_first_document(table):
    docs = table(
        [(key, f"Copied whole, edition {key}") for key in (7, 5, 6)], DOCUMENTS_SCHEMA
    )
    result = drop_recurring_lines(docs, TREE, keep_first=True).select("doc_id", "text")
    assert_rows(result, [(5, "Copied whole, edition 5"), (6, ""), (7, "")])


def test_empty_input(table):
    assert drop_recurring_lines(table([], DOCUMENTS_SCHEMA)).collect() == []


def test_templates_ignore_ascii_whitespace_differences(table):
    separators = [" ", "  ", "\t", "\x0b", "\f", "\r", " \t "]
    texts = [
        sep.join(["", "Seen", "by", str(i), "readers", ""])
        for i, sep in enumerate(separators)
    ]
    rows = [
        (i, f"{text}\n{separators[i]}\n{generate_text(i, 9)}")
        for i, text in enumerate(texts)
    ]
    nbsp_row = (99, "Seen\xa0by 5 readers")
    assert_rows(
        drop_recurring_lines(table([*rows, nbsp_row], DOCUMENTS_SCHEMA)).select(
            "doc_id", "text"
        ),
        [*((doc_id, text.partition("\n")[2]) for doc_id, text in rows), nbsp_row],
    )


@pytest.mark.parametrize("verbatim", [2, 3])
def test_long_verbatim_lines_use_lower_document_threshold(table, verbatim):
    long_lines = "\n".join(
        [*(generate_text(n_words, n_words) for n_words in (5, 11, 51)), "临床试验" * 30]
    )
    lines_by_id = {
        **dict.fromkeys((0, 1), long_lines),
        2: "\n".join([generate_text(1, 60)] * 2),
        3: "The drug reduced mortality in older patients",
        4: "The drug increased mortality in younger patients",
        **dict.fromkeys(range(10, 14), "Thanks a lot"),
        **dict.fromkeys(range(20, 25), "Back to top"),
    }
    rows = [
        (key, f"{generate_text(100 + key, 200)}\n{lines}")
        for key, lines in lines_by_id.items()
    ]
    stripped_ids = [*range(20, 25), *((0, 1) if verbatim == 2 else ())]
    config = TemplateTreeConfig(min_documents_verbatim=verbatim)
    assert_rows(
        drop_recurring_lines(table(rows, DOCUMENTS_SCHEMA), config).select(
            "doc_id", "text"
        ),
        [
            (key, text.partition("\n")[0] if key in stripped_ids else text)
            for key, text in rows
        ],
    )


def mine_templates_reference(lines):
    """Map each line to its template, merging each leaf's patterns by core tokens to convergence."""
    masked = {
        line: tuple(re.sub(r"\S*([\d@]|://)\S*", "<*>", line).split()) for line in lines
    }
    leaves, merged_into = defaultdict(set), {
        pattern: pattern for pattern in masked.values()
    }
    for pattern in merged_into:
        leaves[len(pattern), pattern[:2]].add(pattern)
    for members in leaves.values():
        patterns, prev_count = members, math.inf
        while 1 < len(patterns) < prev_count:
            support = Counter(
                slot for pattern in patterns for slot in enumerate(pattern) if slot[1]
            )
            patterns_by_core = defaultdict(list)
            for pattern in patterns:
                common = sorted(
                    (-support[s], s) for s in enumerate(pattern) if support[s] > 1
                )
                if len(common) >= (n_core := math.ceil(round(0.7 * len(pattern), 6))):
                    patterns_by_core[
                        frozenset(slot for _, slot in common[:n_core])
                    ].append(pattern)
            merges = {
                pattern: tuple(
                    tokens[0] if len(set(tokens)) == 1 else "" for tokens in zip(*group)
                )
                for group in patterns_by_core.values()
                for pattern in group
            }
            merged_into |= {
                p: merges.get(merged_into[p], merged_into[p]) for p in members
            }
            patterns, prev_count = set(merges.values()), len(patterns)
    return {
        line: tuple(t or "<*>" for t in merged_into[pattern])
        for line, pattern in masked.items()
    }


def drop_recurring_lines_reference(texts):
    """Yield the cleaned texts expected with the default config. Texts must be ordered by ID."""
    lines = {
        text: [" ".join(line.split()) for line in text.split("\n")] for text in texts
    }
    templates = mine_templates_reference(
        {line for doc_lines in lines.values() for line in doc_lines if line}
    )
    shingles = {
        text: set(zip(*(text.split()[i:] for i in range(5)))) or {text}
        for text in texts
    }

    def get_keys(line):
        is_long = len(line.split()) >= 5 or len(line) >= 30
        is_partly_masked = "<*>" in templates[line] and set(templates[line]) != {"<*>"}
        return [(line, 2 if is_long else 5), *[(templates[line], 5)] * is_partly_masked]

    def is_near_duplicate(text, first):
        return len(shingles[text] & shingles[first]) >= 0.6 * len(
            shingles[text] | shingles[first]
        )

    duplicate_flags = defaultdict(dict)
    for text, doc_lines in lines.items():
        for key in (key for line in doc_lines if line for key in get_keys(line)):
            duplicate_flags[key][text] = is_near_duplicate(
                text, next(iter(duplicate_flags[key]), text)
            )
    recurring = {
        key
        for key, flags in duplicate_flags.items()
        if 1 + [*flags.values()].count(False) >= key[1]
    }
    for text in texts:
        matches = [
            recurring.intersection(get_keys(line)) if line else ()
            for line in lines[text]
        ]
        dropped_bytes = sum(
            len(line.encode()) for line, keys in zip(lines[text], matches) if keys
        )
        if 2 * dropped_bytes > len(text.encode()):
            matches = [
                [key for key in keys if not duplicate_flags[key][text]]
                for keys in matches
            ]
        yield "\n".join(
            line for line, keys in zip(text.split("\n"), matches) if not keys
        )


def test_job_matches_reference_and_preserves_near_duplicates(spark, tmp_path):
    rng = random.Random(2)

    def generate_line():
        words = rng.choices(["ab", "cd", "ef", "7"], [8, 4, 1, 1], k=rng.randint(0, 8))
        return rng.choice([" ", " ", "  "]).join(words)

    texts = [
        "\n".join(
            [generate_line(), generate_text(i, 40), generate_line(), generate_line()]
        )
        for i in range(120)
    ]
    duplicate_text = "\n".join(
        [generate_text(200, 90), "Ha.", generate_text(201, 120), generate_text(202, 60)]
    )
    quoted_text = generate_text(203, 70)
    texts += [
        *[duplicate_text] * 6,
        *(replace_words(duplicate_text, 30 * i + 9) for i in range(6)),
    ]
    texts += [quoted_text, f"{generate_text(204, 300)}\n{quoted_text}"]
    expected = list(drop_recurring_lines_reference(texts))
    assert (
        expected[120:] == [*texts[120:-1], generate_text(204, 300)]
        and expected[:120] != texts[:120]
    )
    result = jobs.strip_recurring_lines(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    assert_rows(result.select("doc_id", "text"), enumerate(expected))


@pytest.mark.parametrize("n_documents", [50, 2000])
def test_templates_mask_variable_words_regardless_of_corpus_size(table, n_documents):
    # The names and forums are synthetic.
    names, forums = (
        [generate_text(seed, 1, language) for seed in range(100)]
        for language in ("aa", "bb")
    )
    common_template = "Posted by {} in the {} section of this site"
    rare_template = "Posted by {} from a phone while on the road"
    rng = random.Random(1)
    texts = [
        common_template.format(rng.choice(names), rng.choice(forums))
        for _ in range(n_documents)
    ]
    texts += [rare_template.format(name) for name in names[:5]]
    texts += [f"Posted by {name} {generate_text(i, 7)}" for i, name in enumerate(names)]
    result = recurring_lines(table(enumerate(texts), DOCUMENTS_SCHEMA))
    assert_rows(
        result.groupBy("template").count(),
        [
            (common_template.format("<*>", "<*>"), n_documents),
            (rare_template.format("<*>"), 5),
        ],
    )


def test_duplicate_rows_count_each_dropped_line_once(table):
    rows = [
        (key, f"{generate_text(key, 20)}\nBack to top\nLog in")
        for key in (1, 2, *[3] * 40)
    ]
    result = drop_recurring_lines(table(rows, DOCUMENTS_SCHEMA), TREE)
    assert_rows(result.select("doc_id", "n_dropped"), [(key, 2) for key, _ in rows])


def test_uncompared_texts_are_shuffled_once(table, traffic):
    rng = random.Random(0)
    bodies = ["".join(rng.choices(ascii_lowercase, k=4000)) for _ in range(300)]
    texts = [
        body + f"\nPage {i} of the same list" * (i < 6) for i, body in enumerate(bodies)
    ]
    with traffic() as metrics:
        stripped = drop_recurring_lines(table(enumerate(texts), DOCUMENTS_SCHEMA))
        assert_rows(stripped.select("doc_id", "text"), enumerate(bodies))
    assert metrics["shuffled_bytes"] < 1.5 * sum(map(len, texts))
