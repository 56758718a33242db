"""Small edge-case input tables with ties, boundary values, hot keys and malformed text.

All data is synthetic, including the names and corrupted JSON. Values are drawn from small pools so
that collisions are frequent.
"""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from feedops import schemas
from tests.helpers import create_arrow_table, utc

PLACES = ["北町", "南村", "north", "North", " 北町", "", "東市", "西市"]
CATEGORIES = ["温泉", "登山", "宇宙", "温泉 登山", "無", ""]
USER_IDS = ["", "A", *[f"user-{number}" for number in range(60)]]
TITLES = [
    "",
    "x",
    "aaaa",
    "AaAa b",
    "🌱🌱🌱温泉",
    "ｚ温泉",
    'say "ÀÉ"\\\n登山',
    *[
        f"{topic}の話 {number}"
        for topic in ("温泉", "登山", "宇宙")
        for number in range(12)
    ],
]
URLS = ["", "u/🌱", "u/ｚ", "U/1", *[f"u/{number}" for number in range(110)]]
NAMES = [
    "あ",
    "NULL",
    "",
    " あ ",
    'a,"b"',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#a",
    "\t",
    None,
]
MEASURES = [
    0.0,
    0.0,
    -0.0,
    0.125,
    1.0,
    2.5,
    -3.25,
    40.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-01-05",
    "2024-1-5 01:02:03",
    "2024-01-05T24:00:00",
    "2024-01-05T10:00:60",
    "2023-02-29T10:00:00",
    " 2024-01-05T10:00:00",
    "2024-01-05T10:00:00\n",
    "2024-01-05T10:00:00.1234567",
    "2024-01-05T10:00:00+0900",
    "２０２４-01-05T10:00:00",
    "now",
]
BIRTH_DATES = ["1984-12-31", "1994-01-01", "2031-05-09", "1900-01-01"]
BIRTH_DATES += ["2023-02-30", "84-1-1", "", None]

# Boundary timestamps for the queries: midnight in UTC and Tokyo, week boundaries and cutoffs.
USER_TIME_BOUNDARIES = [
    "2023-10-16T15:00",
    "2023-10-22T15:00",
    "2023-11-30T00:00",
    "2023-12-17T00:00",
]
USER_TIME_BOUNDARIES += [
    "2023-12-31T15:00",
    "2024-01-01T00:00",
    "2024-01-09T00:00",
    "2024-01-14T15:00",
]
NEWS_TIME_BOUNDARIES = [
    f"2024-01-{day}T00:00" for day in ("09", "12", "12", "13", "13", "14", "15", "17")
]

EXTREME_TIMESTAMPS = [
    "1900-01-01 00:00:00",
    "2999-12-31T23:59:59.999999",
    "2024-01-05T10:00:00+14:00",
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every input table as Parquet; those missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUTS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _TableGenerator(seed)
    extreme_rows = _build_extreme_rows()
    return {
        name: getattr(generator, name)() + extreme_rows.get(name, [])
        for name in schemas.INPUTS
    }


def _build_extreme_rows() -> dict[str, list[tuple]]:
    """Return rows with extreme timestamp and string values, keyed by table name."""
    arrived_at = utc("2024-01-09T00:00")
    profile = (
        "0001-01-01",
        "男性",
        "\ufeff" + "あ" * 5_000,
        "a\x00\u2028b",
        "北町",
        "温泉",
    )
    return {
        "users_cdc_raw": [
            ("INSERT", f"extreme-{number}", timestamp, *profile, arrived_at, number)
            for number, timestamp in enumerate(EXTREME_TIMESTAMPS, 10_000)
        ],
        "news": [
            (
                number,
                arrived_at,
                None,
                None,
                "aaaa",
                None,
                f"extreme/{number}",
                None,
                timestamp,
                None,
            )
            for number, timestamp in enumerate(
                [*EXTREME_TIMESTAMPS, "1582-10-10T00:00:00"], 10_000
            )
        ],
        "weather": [
            (utc("1969-12-31T15:00"), "北町", 1.0, 1.0),
            (utc("2024-01-15T01:00:00.000001"), "a/b=c", 1.0, -1.0),
        ],
    }


class _TableGenerator(random.Random):
    """Random row generator with one method per input table."""

    def skewed(self, pool):
        """Return the pool's last value with probability 1/3, otherwise a random value or None."""
        return pool[-1] if self.random() < 1 / 3 else self.choice([None, *pool])

    def near(self, boundaries):
        offsets = [
            0,
            0,
            0,
            1e-6,
            -1e-6,
            0.5,
            1,
            -1,
            3600,
            86400,
            self.randrange(300_000),
        ]
        seconds = self.choice(offsets)
        return utc(self.choice(boundaries)) + timedelta(seconds=seconds)

    def time_text(self, boundaries):
        if self.random() < 0.08:
            return self.choice([*INVALID_TIMESTAMPS, "1969-12-31T23:59:59.5"])
        offset_hours, zone_suffix = self.choice(
            [(0, ""), (0, "Z"), (9, "+09:00"), (-5.5, "-05:30")]
        )
        local_time = (self.near(boundaries) + timedelta(hours=offset_hours)).replace(
            tzinfo=None
        )
        return local_time.isoformat(self.choice("T ")) + zone_suffix

    def vector(self):
        return [self.gauss(0, 0.18) for _ in range(32)]

    def broken_vectors(self):
        return [
            None,
            [],
            [1.0] * 31,
            [1.0] * 33,
            [None] + [0.1] * 31,
            [math.nan] + [0.1] * 31,
        ]

    def users_cdc_raw(self):
        arrival_times = sorted({self.near(USER_TIME_BOUNDARIES) for _ in range(16)})
        change_types = (
            ["INSERT", "UPDATE"] * 8 + ["DELETE"] * 3 + ["delete", "INSERT ", "", None]
        )
        profiles = [
            (
                self.choice(BIRTH_DATES),
                self.choice(["男性", "女性", "女性", "", None]),
                self.choice(NAMES),
                self.choice(NAMES),
                self.skewed(PLACES),
                self.skewed(CATEGORIES[::-1]),
            )
            for _ in range(50)
        ]
        header = tuple(StructType.fromDDL(schemas.USER_DROP).names)
        changes = [header, (None,) * 9]
        for _ in range(700):
            envelope = (
                self.choice(change_types),
                self.skewed(USER_IDS),
                self.time_text(USER_TIME_BOUNDARIES),
            )
            changes.append(envelope + (self.skewed(profiles) or (None,) * 6))
        changes += [changes[-1]] * 40 + self.sample(changes, 60)
        line_numbers = self.sample(range(-50, 5_000), len(changes))
        return [
            (*change, self.choice(arrival_times), line_number)
            for change, line_number in zip(changes, line_numbers)
        ]

    def locations(self):
        coordinates = [(35.0, 139.0), (35.0625, 138.9375), (34.9375, 139.0625)]
        coordinates += [(-0.03, 0.03), (35.1, 139.0)]
        return [(name, *self.choice(coordinates)) for name in [*PLACES[1:], "無人島"]]

    def dimension_lines(self):
        edge_cases = [
            '7,"模型, ""小""",x',
            "x,陶芸",
            "9,,Nashi",
            "10,盆栽,Bonsai,surplus",
            "",
            "  ",
            "1.5, 茶 ,",
        ]
        regular_lines = [
            f"{number},{name},Name" for number, name in enumerate([*CATEGORIES, "温泉"])
        ]
        files = [
            "last_names",
            "first_names_male",
            "first_names_female",
            "news_categories",
            "別 %+",
        ]
        header = "no,kanji,alphabet"
        lines = list(
            enumerate([header, *regular_lines, *edge_cases, header, "#1,a,b"], 1)
        )
        return [
            (f"{file}.csv", *line)
            for file in files
            for line in self.sample(lines, len(lines))
        ]

    def weather(self):
        start = utc("2024-01-01T13:00")
        keys = set()
        for _ in range(1_500):
            hour = self.choice([0, 1, 2, 3, 9, 11, 12, 14, 21]) + 24 * self.randrange(
                15
            )
            minutes = self.choice([0] * 9 + [30, self.randrange(60)])
            keys.add(
                (
                    start + timedelta(hours=hour, minutes=minutes),
                    self.skewed(PLACES) or "北町",
                )
            )
        return [
            (*key, self.choice(MEASURES), self.choice(MEASURES)) for key in sorted(keys)
        ]

    def weather_responses(self):
        rows = []
        for response_id in self.sample(range(-5, 500), 220):
            start = int(utc("2024-01-14T12:00").timestamp()) + self.choice(
                [0, 0, 3600, 180_000]
            )
            step, length = self.choice([3600] * 5 + [1800, 10_800]), self.choice(
                [0, 1, 5, 5, 8]
            )
            series_fields = [
                start,
                start + step * length - self.choice([0, 0, 1]),
                step,
            ]
            series_fields += [
                self.choices(MEASURES[:8] * 3 + MEASURES, k=length) for _ in range(2)
            ]
            if self.random() < 0.2:
                index = self.randrange(5)
                series_fields[index] = self.choice(
                    [None, 0, -1] if index < 3 else [None, [1.0] * 3]
                )
            latitude = self.choice([35.0, 35.03125, 34.9, 35.2, 0.0, None, math.nan])
            longitude = self.choice([139.0, 139.0, 138.96875, -0.0, None, math.inf])
            fetched_at = self.near(["2024-01-14T12:00", "2024-01-14T15:00"])
            rows.append(
                (
                    response_id,
                    fetched_at,
                    self.skewed(PLACES),
                    latitude,
                    longitude,
                    *series_fields,
                )
            )
        return rows

    def article(self, urls):
        publisher = {"id": None, "name": self.skewed(["", "北報", "南報"])}
        return {
            "source": self.choice([None, publisher, publisher, publisher]),
            "author": self.choice(NAMES),
            "title": self.skewed(TITLES),
            "description": None,
            "url": self.skewed(urls),
            "urlToImage": self.choice(["i/1", None]),
            "publishedAt": self.time_text(NEWS_TIME_BOUNDARIES),
            "content": self.choice(NAMES),
        }

    def news(self):
        ids = self.sample(range(-20, 2_000), 260)
        return [
            (n, self.near(NEWS_TIME_BOUNDARIES), *self.article(URLS[:95]).values())
            for n in ids
        ]

    def news_responses(self):
        def generate_body():
            articles = [
                {
                    key: value
                    for key, value in self.article(URLS).items()
                    if self.random() < 0.95
                }
                for _ in range(self.randrange(7))
            ]
            articles += self.choices(
                [None, 7, "{}", [], {}, {"URL": "x", "more": [1]}], k=2
            )
            self.shuffle(articles)
            return self.damaged({"status": "ok", "articles": articles})

        bodies = [generate_body() for _ in range(70)]
        bodies += ['{"articles": []}', '{"articles": null}', '{"articles": {}}']
        bodies += [
            '[{"articles": []}]',
            '{"status": 1, "status": 2, "articles": [{"url": "twice"}]}',
        ]
        ids = self.sample(range(500), len(bodies))
        return [
            (n, self.near(["2024-01-15T03:00"]), body) for n, body in zip(ids, bodies)
        ]

    def damaged(self, document):
        text = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        invalid_payloads = [
            None,
            "",
            "null",
            "3",
            "<html>",
            text[:-1],
            text[:40],
            text + "]",
            text + text,
        ]
        return self.choice(
            [text] * 30 + [*invalid_payloads, f"{text},{text}", '{"error": "timeout"}']
        )

    def title_vectors(self):
        vectors = [[0.0] * 32, self.vector()]
        while len(vectors) < len(TITLES):
            perturbed = [x + self.gauss(0, 0.036) for x in vectors[-1]]
            vectors.append(
                self.choice([vectors[-1], perturbed, perturbed, self.vector()])
            )
        vectors[10:16] = self.broken_vectors()
        return [pair for index, pair in enumerate(zip(TITLES, vectors)) if index != 9]

    def term_vectors(self):
        valid_vectors = {
            term: self.vector()
            for term in ["30代", "-10代", "女性", "西市", "温泉", "登山", ""]
        }
        valid_vectors |= {
            "無": [0.0] * 32,
            "反温泉": [-x for x in valid_vectors["温泉"]],
        }
        return [
            *valid_vectors.items(),
            *zip(["宇宙", "男性", "a", "b", "c", "d"], self.broken_vectors()),
        ]

    def search_requests(self):
        queries = [
            "",
            " ",
            "温泉 反温泉",
            "無",
            "宇宙 d",
            "温泉　登山",
            "登山  温泉 登山",
            "AA",
            "🌱🌱",
            "温泉",
        ]
        return [
            (
                request_id,
                self.near(NEWS_TIME_BOUNDARIES),
                self.skewed(queries),
                self.choice([None, -1, 0, 1, 5, 2**31 - 1]),
                self.choice([None, None, -1, 0, 1, 2, 30, 2**31 - 1]),
            )
            for request_id in range(120)
        ]

    def served_results(self):
        def generate_result():
            urls = [self.skewed(URLS) for _ in range(self.choice([0, 1, 3, 3, 9]))]
            titles = [self.skewed(TITLES) for _ in urls]
            if self.random() < 0.5:
                hits = [
                    dict(
                        id=url,
                        title=title,
                        publishedAt=self.time_text(NEWS_TIME_BOUNDARIES),
                        distance=1,
                    )
                    for url, title in zip(urls, titles)
                ]
                return hits + self.choice([[], [], [], [], [{}], [None], [3]])
            nested_titles = [[titles], [titles[:2], [], titles[2:]]]
            columnar_result = {
                "ids": self.choice(
                    [[urls], [urls], [urls[:1], urls[1:]], [urls[:2]], None]
                ),
                "documents": self.choice(nested_titles * 4 + [[], [[7]]]),
                "metadatas": self.choice([[[{"publishedAt": -1}, None, {}]], None]),
                "distances": [[1e-7, None, 0.1]],
            }
            invalid_overrides = [{"documents": ["a"]}, {"documents": [titles, None]}]
            return columnar_result | self.choice([{}] * 12 + invalid_overrides)

        days = [date(2024, 1, day) for day in (1, 2, 9, 10, 14)]
        rows = [
            (
                self.skewed(USER_IDS) or "B",
                self.choice(days),
                self.damaged(generate_result()),
            )
            for _ in range(400)
        ]
        duplicate_key_json = '{"documents": [["twice"]], "uris": null, "uris": null}'
        return [*rows, *rows[:30], ("B", days[0], duplicate_key_json)]

    def embedding_model(self):
        return []
