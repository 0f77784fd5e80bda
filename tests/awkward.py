"""Input tables sampled from edge-case values. All names, texts and malformed records are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from rostermark.sources.schemas import EMPLOYEES
from tests.builders import parse_utc_timestamp, terms

CATALOGUE = ["2136", "3131", "2121", "8124", "0419", "2231", "1135"]
KNOWN_REGIONS = ["London", "Wales", "Scotland", "Offshore", "United Kingdom"]
VOCABULARY = [
    *(
        "python",
        "sql",
        "sql tuning",
        "tuning",
        "aws",
        "go go",
        "hv cable jointing",
        "cable jointing",
        "nmc pin",
    ),
    *(
        "c++",
        ".net",
        "ci/cd tooling",
        "it-led/ux rollout",
        "r modelling",
        "résumé screening",
        "end of life care",
    ),
    *("3d_scan", "never used"),
]

CODES = [*CATALOGUE[:5], *["2136"] * 5, "419", "2136.0", " 2136", "9990", "", None]
REGIONS = [
    *["London"] * 5,
    "Wales",
    "Wales",
    "Scotland",
    "United Kingdom",
    "london",
    "London ",
    "All",
    "",
    None,
]
TITLES = [
    "Software Developer",
    "Battery Design Engineer",
    " software developer",
    'Nurse, "Bank"',
    "Émigré",
    "",
    None,
]
SALARIES = [
    None,
    0,
    -5,
    1,
    30_000,
    30_001,
    34_500,
    40_000,
    40_001,
    46_000,
    46_001,
    12_345_678_901,
]
SKILLS = [
    *(
        "Python",
        "python",
        " Python ",
        "SQL",
        "SQL Tuning",
        "AWS",
        "Laws",
        "Reactor",
        "NMC Pin",
        "nmc  pin",
        "Go Go",
    ),
    *("Tuning", "RÉSUMÉ SCREENING", "\tSQL", "AWS\u00a0", "", " ", "C++", "🌱", "～"),
]
FRAGMENTS = [
    *VOCABULARY[:-1],
    *(
        "PYTHON",
        "pythonic",
        "SQL-tuning",
        "sql a tuning",
        "go go go",
        "HV\ncable\r\njointing",
        "c++x",
        "asp.net",
    ),
    *(
        "resume screening",
        "the duty log",
        "x",
        '"quoted", \\',
        "<b>",
        "🌱",
        "数据 库",
        "#",
    ),
]
CREATED = [
    *(
        "2023-01-01",
        "2023-01-31",
        "2023-03-03",
        "2023-04-01",
        "2024-02-29",
        "2024-06-30T23:30:00-02:00",
        "2024-07-01",
    ),
    *(
        "2024-09-29",
        "2024-10-15",
        "2023-02-29",
        "2023-1-5",
        "2023-01",
        "01/02/2023",
        " 2023-01-01",
        "",
        None,
    ),
]
RATES = [None, Decimal("0"), Decimal("0.125"), Decimal("0.333"), Decimal("1.305")]
COUNTS = [None, 0, 7, 44, 1_125, 20_000]


class _RecordGenerator(random.Random):
    def record(self, **pools: list) -> dict:
        return {name: self.choice(pool) for name, pool in pools.items()}

    def moments(self) -> list:
        """Return timestamps around midnight UTC and an hour apart across the test time zone's DST fall-back."""
        starts = [
            parse_utc_timestamp("2023-01-31T23:59:59"),
            parse_utc_timestamp("2024-04-06T13:30"),
        ]
        return [
            start + timedelta(hours=hours, microseconds=7)
            for start in starts
            for hours in (0, 1, 48)
        ]

    def skill_lists(self) -> list:
        return [
            None,
            *(";".join(self.choices(SKILLS, k=size)) for size in (0, 1, 3, 4, 5, 7)),
        ]

    def texts(self) -> list:
        joined = (
            self.choice([" ", ", ", ".\n"]).join(self.choices(FRAGMENTS, k=size))
            for size in (0, 1, 1, 2, 3, 6)
        )
        return [None, *joined, "long " * 120 + self.choice(FRAGMENTS)]

    def employee(self, employee_id: str) -> dict:
        return self.record(
            employee_id=[employee_id],
            name=["Ada Example", "Example, Bo", ' "Cy" \\ ', "n" * 101, "NA", "", None],
            age=[None, -1, 17, 19, 20, 35, 49, 49, 50, 54, 55, 57, 58, 60, 68, 1987],
            department=[
                "Digital Services",
                "Clinical Operations",
                "digital services",
                "",
                None,
            ],
            job_title=TITLES,
            salary=SALARIES,
            region=REGIONS,
            soc_code=CODES,
            skills=self.skill_lists(),
            tenure_years=[
                None,
                Decimal("0.0"),
                Decimal("1.5"),
                Decimal("12.0"),
                Decimal("999.9"),
            ],
            performance_rating=[None, 0, 1, 3, 4, 5, 10],
            retirement_risk=["Low", "Medium", "High", "medium", None],
            succession_readiness=[
                "No Successor",
                "No Successor",
                "Ready Now",
                "no successor",
                None,
            ],
        )

    def posting(self, job_id: str, fetched_at: object) -> dict:
        return self.record(
            job_id=[job_id],
            title=TITLES,
            description=self.texts(),
            created=CREATED,
            company=[
                "Acme",
                " ACME ",
                "Acme",
                "Öko",
                "Zed",
                "B",
                "C",
                "D",
                "Confidential",
                " ",
                "c" * 101,
                None,
            ],
            region=REGIONS,
            soc_code=CODES,
            salary_min=SALARIES,
            salary_max=[*SALARIES, 46_001, 50_000],
            category=["Tech", "Tech", "", None],
            skills_required=self.skill_lists(),
            source=["scraped_mock", "scraped_mock", "job_api", "", None],
            fetched_at=[fetched_at],
        )

    def roster_line(self) -> str:
        record = self.employee(
            self.choice([f"E{self.randrange(380, 440)}"] * 9 + ["N/A"])
        )
        fields = ["" if value is None else str(value) for value in record.values()]
        if self.random() < 0.15:
            fields[self.choice([2, 5, 9, 10])] = self.choice(
                ["forty", "1e3", "+5", " 7", "5\n", "1.25", "٣", "null"]
            )
        needs_quotes = [
            self.random() < 0.2 or "," in field or '"' in field for field in fields
        ]
        text = ",".join(
            '"' + f.replace('"', '""') + '"' if quote else f
            for f, quote in zip(fields, needs_quotes)
        )
        malformed = [
            "",
            ",".join(EMPLOYEES.names),
            text + ",",
            text[:25],
            f'"{text}',
            f'x"y{text}',
            f'{text}"',
        ]
        return self.choice([text] * 25 + malformed)

    def body(self) -> str | None:
        postings = [
            self.record(
                id=[f"J{self.randrange(380, 420)}"] * 6 + ["", None],
                title=TITLES,
                description=self.texts(),
                created=CREATED,
                company=[
                    {"display_name": "Acme"},
                    {"display_name": ""},
                    {"display_name": None},
                    {},
                    None,
                ],
                location=[
                    {"area": ["UK", "Leeds"]},
                    {"area": []},
                    {"area": [None, "Leeds"]},
                    {},
                    None,
                ],
                salary_min=[
                    30_000,
                    30_000.5,
                    -1,
                    1e20,
                    "30000",
                    "competitive",
                    "NaN",
                    True,
                    None,
                ],
                salary_max=[41_000, [41_000], {"amount": 1}, None],
                hours=["full time"],
            )
            for _ in range(self.randrange(5))
        ]
        results = [
            {key: value for key, value in posting.items() if self.random() < 0.9}
            for posting in postings
        ]
        results.insert(
            self.randrange(2), self.choice([None, 3, '{"id": "J400"}', [], {}])
        )
        body = json.dumps(
            {"count": "many", "results": results},
            ensure_ascii=self.random() < 0.5,
            indent=1,
        )
        malformed = [
            None,
            "",
            "<html>",
            '{"error": "x"}',
            '{"results": {}}',
            body[:-1],
            f"{body} x",
            f"[{body}]",
        ]
        return self.choice(
            [body] * 20
            + malformed
            + [body + body, body.replace('"', "'"), '{"results": []}']
        )

    def observations(self) -> list | None:
        observations = [
            self.record(
                geography=[
                    "United Kingdom",
                    "London",
                    "London",
                    "Wales",
                    "london",
                    None,
                ],
                period_start=[
                    date(2023, 1, 31),
                    date(2023, 3, 1),
                    date(2024, 7, 1),
                    None,
                ],
                weekly_pay=[
                    600.5,
                    700.25,
                    812.1,
                    0.0,
                    -1.0,
                    float("nan"),
                    float("inf"),
                    None,
                ],
                status=["revised", "suppressed", "", None],
            )
            for _ in range(6)
        ]
        return self.choice([observations] * 4 + [[None, *observations], [], None])

    def published(self, **metrics: list) -> list[dict]:
        markets = [
            (code, region)
            for code in [*CATALOGUE[:4], "9990"]
            for region in [*KNOWN_REGIONS, "london"]
        ]
        labels = {
            "soc_title": ["Published title", None],
            "category": ["Tech", "Healthcare", None],
        }
        sampled_markets = [markets[0], *self.sample(markets[1:], 22)]
        return [
            self.record(soc_code=[code], region=[region], **labels, **metrics)
            for code, region in sampled_markets
        ]

    def with_copies(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.choices(records, k=len(records) // 5)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every input table, respecting only the tables' key constraints."""
    gen = _RecordGenerator(seed)
    employees = [
        gen.employee(key)
        for key in ["", "E-far-too-long", *(f"E{number}" for number in range(400))]
    ]
    postings = [
        gen.posting(job_id, fetched_at)
        for job_id in ["", *(f"J{number}" for number in range(400))]
        for fetched_at in gen.sample(gen.moments(), gen.choice([1, 1, 1, 2, 5]))
    ]
    metrics = dict.fromkeys(
        ["base_salary", "base_vacancies", "national_employment", "annual_graduates"],
        COUNTS,
    )
    return {
        "employees": gen.with_copies(employees),
        "job_postings": gen.with_copies(postings),
        "roster_lines": [
            gen.record(
                line_id=[n],
                file_name=["a.csv"],
                extracted_at=gen.moments(),
                line_text=[gen.roster_line()],
            )
            for n in range(200)
        ],
        "job_descriptions": [
            gen.record(
                jd_id=[n],
                job_title=TITLES,
                soc_code=CODES,
                description_text=gen.texts(),
            )
            for n in range(90)
        ],
        "posting_pages": [
            gen.record(
                page_id=[n],
                search_term=["nurse", "Nurse", ""],
                fetched_at=gen.moments(),
                body=[gen.body()],
            )
            for n in range(120)
        ],
        "wage_responses": [
            gen.record(
                response_id=[n], fetched_at=gen.moments(), obs=[gen.observations()]
            )
            for n in range(25)
        ],
        "occupations": [
            gen.record(
                soc_code=[code],
                soc_title=["A", "B", code],
                retirement_rate=RATES,
                **metrics,
            )
            | {"is_corporate": code in ("0419", "1135")}
            for code in CATALOGUE
        ],
        "region_factors": [
            gen.record(
                region=[region],
                pay_multiplier=RATES,
                vacancy_weight=RATES,
                employment_share=RATES,
            )
            for region in KNOWN_REGIONS
        ],
        "skill_terms": terms(*VOCABULARY),
        "salary_benchmarks": gen.published(
            median_salary=[None, 0, -1, 34_500, 40_000, 40_000, 46_000],
            mean_salary=COUNTS,
            hourly_median=[None, Decimal("0"), Decimal("20.51")],
        ),
        "vacancy_benchmarks": gen.published(
            vacancies_2023=COUNTS,
            vacancies_2024=COUNTS,
            growth_rate=[*RATES, Decimal("-0.12")],
        ),
        "labour_supply": gen.published(
            employed_count=COUNTS,
            unemployed_count=COUNTS,
            retirement_risk_rate=RATES,
            annual_grad_supply=COUNTS,
        ),
        "leavers": [
            gen.record(
                exit_id=[n],
                employee_id=[f"E{gen.randrange(340, 450)}"] * 9 + [None],
                left_on=[
                    date(1999, 1, 1),
                    date(2024, 1, 31),
                    date(2024, 4, 1),
                    date(2024, 12, 31),
                    date.max,
                    None,
                ],
                reason=["Resignation", "Retirement", "Dismissal", "retirement ", None],
            )
            for n in range(150)
        ],
    }
