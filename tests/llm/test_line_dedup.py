import random
from os.path import commonprefix

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    generate_text,
    collect_sorted_rows,
    read_table_rows,
    get_max_text_by_id,
)
from tillstar.llm.jobs import deduplicated_lines
from tillstar.llm.line_dedup import remove_repeated_lines
from tillstar.llm.suffix_array import (
    find_longest_previous_matches,
    build_suffix_array,
    build_lcp_array,
)


def brute_force_line_dedup(rows):
    """Remove every run of consecutive lines that has occurred before and contains at least one word."""
    seen, results = set(), []
    for doc_id, text in get_max_text_by_id(rows).items():
        lines, removed_indices = text.split("\n"), set()
        word_counts = [len(line.encode().split()) for line in lines]
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run_hash = hash(tuple(lines[start:end]))
                if run_hash in seen and any(word_counts[start:end]):
                    removed_indices.update(range(start, end))
                seen.add(run_hash)
        results.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return results


def test_job_matches_brute_force(spark, sample_dir):
    assert collect_sorted_rows(
        deduplicated_lines(spark, sample_dir).drop("runs")
    ) == brute_force_line_dedup(read_table_rows(sample_dir))


def test_edge_cases_match_brute_force(spark):
    assert collect_sorted_rows(
        remove_repeated_lines(make_edge_case_documents(spark)).drop("runs")
    ) == brute_force_line_dedup(EDGE_CASE_ROWS)


def test_removes_only_later_occurrences_of_repeated_runs(spark):
    passage = generate_text(0, 60)
    rows = [
        (2, f"x\na\nb\nc\ny\n{passage}"),
        (1, f"{passage}\nw\na\nb\nc"),
        (3, "a\nb\nz\nc"),
    ]
    assert collect_sorted_rows(remove_repeated_lines(documents(spark, rows))) == [
        (*rows[1], 0, []),
        (2, "x\ny", 4, [(1, 3), (5, 1)]),
        (3, "z", 3, [(0, 2), (3, 1)]),
    ]


def test_keeps_short_shared_footer_once_and_preserves_blank_lines(spark):
    # The texts and their nine-word footer are synthetic.
    footer = generate_text(0, 9)
    bodies = [f"title {n}\n\n \t\nbody {n}" for n in range(300)]
    rows = [(n, f"{body}\n{footer}") for n, body in enumerate(bodies)]
    assert collect_sorted_rows(remove_repeated_lines(documents(spark, rows))) == [
        (*rows[0], 0, []),
        *((n, bodies[n], 1, [(4, 1)]) for n in range(1, 300)),
    ]


def test_plan_uses_single_join_without_broadcast_or_sort(spark, capsys):
    result = remove_repeated_lines(documents(spark, [(1, "a\nb"), (2, "a\nc")]))
    assert collect_sorted_rows(result) == [(1, "a\nb", 0, []), (2, "c", 1, [(0, 1)])]
    result.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert plan.count("Join") == 1 and "Broadcast" not in plan and "Sort" not in plan


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_suffix_array_lcp_and_longest_previous_matches_agree_with_brute_force(
    spark, as_if_large
):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 16))) for _ in range(40)] + [
        "a" * 16,
        "ab" * 8,
    ] * 2
    suffixes = {
        (doc_id, pos): text[pos:]
        for doc_id, text in enumerate(texts)
        for pos in range(len(text))
    }
    symbol_rows = [(*location, suffix[0]) for location, suffix in suffixes.items()]
    symbols = spark.createDataFrame(
        symbol_rows, "doc_id bigint, pos int, symbol string"
    )

    sorted_suffixes = sorted(suffixes.values())
    distinct_suffixes = sorted(set(suffixes.values()))
    lcp_rows = collect_sorted_rows(build_lcp_array(build_suffix_array(symbols)))
    assert [
        (rank, suffixes[doc_id, pos], lcp) for rank, _, doc_id, pos, lcp in lcp_rows
    ] == [
        (
            sorted_suffixes.index(suffix) + 1,
            suffix,
            len(commonprefix([previous, suffix])),
        )
        for previous, suffix in zip(["", *distinct_suffixes], distinct_suffixes)
    ]

    longest_matches = {
        location: max(
            (
                len(commonprefix([suffix, suffixes[other]]))
                for other in suffixes
                if other < location
            ),
            default=0,
        )
        for location, suffix in suffixes.items()
    }
    assert collect_sorted_rows(
        find_longest_previous_matches(symbols, slice_suffixes=7)
    ) == [(*location, n) for location, n in longest_matches.items() if n]
