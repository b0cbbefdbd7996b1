"""A small synthetic catalog of edge cases: nulls, duplicates, ties and deliberately malformed lines."""

from __future__ import annotations

import random

from tests.helpers import make_timestamp

WORDS = "gauge Gauge lattice string brane hole entropy torus théorie λ-term the of on duality, field flux".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    " gauge",
    "gauge  string ",
    "gauge string",
    "THE",
    "a\x0bb\fc\rd",
    "erratum",
]
AUTHOR_LISTS = [
    ",a. ng",
    "A. Ng,",
    "a. ng, b. roy",
    "a. ng,a. ng",
    "B. Roy,É. Kim",
    " b. roy",
    "é. kim,,c. li",
]
AUTHORS = [None, "", ",", *AUTHOR_LISTS]
JOURNALS = [None, "", " ", "Nucl.Phys.", "nucl.phys.", "Nucl.Phys. ", "Phys.Rev."]
EDGE_CASE_YEARS = [
    None,
    1900,
    1993,
    1995,
    1995,
    1996,
    1999,
    2000,
    2000,
    2001,
    2003,
    2147483647,
]
STOP_WORDS = ["the", "of", "on", "a", "it's"]

MALFORMED_PAPER_LINES = [
    "80,199x,gauge",
    "81, 1999 ,gauge",
    "82,1999.0,x",
    "83,99999999999",
    ",1999,gauge",
    "84",
    '"",,"",""',
    '85,+1999,"say \\"gauge\\", twice",a,b,c,d,e',
    "86,1999, padded ,,,",
    "87,1999,gauge,,J1,",
    "87,1999,gauge,,J2,",
]
MALFORMED_TRAIN_LINES = [
    "1 2 yes",
    "1  2 1",
    " 1 2",
    "1 2 1 ",
    "1\t2\t1",
    "1 2 01",
    "1 2 1 x",
    "1 2 1.0",
]
MALFORMED_TEST_LINES = ["1 2 ", "1\t2", "1 2 1", "1  2"]
EDGE_CASE_CITATION_LINES = [
    "1 2",
    "1\t\t2",
    "1\t2 ",
    "\t2",
    "1\t2\t3",
    "87\t81",
    "81\t87",
]


def generate_edge_case_tables(seed: int = 5, size: int = 70) -> dict[str, list[tuple]]:
    """Generate rows for every catalog table, keyed by table name."""
    rng = random.Random(seed)
    ids = [*map(str, range(1, size - 4)), "01", "é", "Z", "#7", "1 0"]

    def random_text(max_words: int) -> str | None:
        if rng.random() < 0.3:
            return rng.choice(EDGE_CASE_TEXTS)
        return " ".join(rng.choices(WORDS, k=rng.randint(1, max_words)))

    def random_paper_fields() -> tuple:
        return (
            rng.choice(EDGE_CASE_YEARS),
            random_text(7),
            rng.choice(AUTHORS),
            rng.choice(JOURNALS),
            random_text(25),
        )

    def random_id() -> str | None:
        return rng.choice(
            [None, "", "007", "999"]
            if rng.random() < 0.08
            else ids[:3] if rng.random() < 0.3 else ids
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def random_change_metadata(change_id: int, ops: list[str]) -> tuple:
        event_hour = 12 * rng.randrange(12)
        return (
            change_id,
            make_timestamp(event_hour),
            make_timestamp(event_hour + rng.choice([0, 1, 48, 49, 500])),
            rng.choice(ops),
        )

    def format_csv_field(value: object) -> str:
        value = (
            "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
        )
        return (
            '"' + value.replace('"', '\\"') + '"'
            if "," in value or '"' in value or rng.random() < 0.2
            else value
        )

    def build_raw_lines(
        rows: list[tuple], separator: str, malformed_lines: list[str]
    ) -> list[tuple]:
        formatted_lines = [
            separator.join(str(value) for value in row if value is not None)
            for row in rows
        ]
        return [
            (line,)
            for line in [
                *formatted_lines,
                *malformed_lines,
                "",
                "  ",
                "\t",
                " \t ",
                "# a comment",
            ]
        ]

    papers = [(paper_id, *random_paper_fields()) for paper_id in ids]
    comments = [("# citing", "cited"), ("# note", None)]
    citations = with_duplicates(
        [(random_id(), random_id()) for _ in range(4 * size)] + comments
    )
    train = with_duplicates(
        [
            (random_id(), random_id(), rng.choice([1, 1, 1, 0, 0, None, -1, 2]))
            for _ in range(7 * size)
        ]
    )
    test = with_duplicates(
        [(random_id(), random_id()) for _ in range(size)]
        + [pair[::-1] for pair in citations[:size]]
    )
    duplicate_id_rows = [
        (rng.choice(ids), *random_paper_fields()) for _ in range(10)
    ] + [(*papers[0][:4], "Other", "x")]
    paper_rows = with_duplicates(papers + duplicate_id_rows)
    paper_lines = [(",".join(map(format_csv_field, row)),) for row in paper_rows]

    paper_changes = []
    for change_id in range(size):
        metadata = random_change_metadata(
            change_id, ["upsert", "upsert", "upsert", "delete", "touch"]
        )
        paper_id = rng.choice([*ids[:15], "new1", "new2"])
        paper_changes.append(
            (
                *metadata,
                paper_id,
                *(random_paper_fields() if metadata[3] != "delete" else [None] * 5),
            )
        )
    citation_changes = []
    for change_id in range(4 * size):
        metadata = random_change_metadata(
            change_id, ["add", "add", "add", "remove", "note"]
        )
        citation_changes.append(
            (
                *metadata,
                *rng.choice([(random_id(), random_id()), rng.choice(citations[:20])]),
            )
        )
    return {
        "papers": papers,
        "train_pairs": train,
        "test_pairs": test,
        "citations": citations,
        "stop_words": [(word,) for word in STOP_WORDS],
        "paper_lines": build_raw_lines(paper_lines, "", MALFORMED_PAPER_LINES),
        "train_lines": build_raw_lines(train, " ", MALFORMED_TRAIN_LINES),
        "test_lines": build_raw_lines(test, " ", MALFORMED_TEST_LINES),
        "citation_lines": build_raw_lines(citations, "\t", EDGE_CASE_CITATION_LINES),
        "paper_changes": with_duplicates(paper_changes),
        "citation_changes": with_duplicates(citation_changes),
    }
