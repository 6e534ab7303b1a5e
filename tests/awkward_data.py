"""Generate small, seeded versions of all six tables, with edge cases that break naive implementations.

All data is synthetic, and the malformed values are intentional.
"""

import csv
import random
from datetime import datetime, timedelta
from pathlib import Path

from pipewell import schemas
from tests.rows import (
    make_amendment,
    make_correction,
    csv_record,
    make_segment,
    make_well,
    write_parquet,
)

_ARCHIVE_SCHEMA = "record_seq bigint, file_name string, csv_text string"
_SCHEMAS = {
    "segments_raw": schemas.SEGMENTS_RAW_SCHEMA,
    "well_failures_raw": schemas.WELLS_RAW_SCHEMA,
    "segment_amendments": schemas.AMENDMENTS_SCHEMA,
    "depth_corrections": schemas.CORRECTIONS_SCHEMA,
    "segment_csv": _ARCHIVE_SCHEMA,
    "well_csv": _ARCHIVE_SCHEMA,
}
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-3",
    ".5",
    "4.",
    "+3.2",
    "1.005",
    "9.93E+03",
    " 12.5",
    "7\t",
    "8\n",
    "12f",
]
_EDGE_CASE_NUMBERS += [
    "inf",
    "NaN",
    "4,960",
    "9999.995",
    "1e400",
    "99999999999999",
    "2019.5",
    "NA",
    "١٢",
]
_EDGE_CASE_PERMIT_DATES = [
    None,
    "",
    "0",
    "42070",
    "2958465",
    "2958466",
    "99999999999",
    "2015-03-07",
    "2015-02-30",
    "0000-01-01",
]
_EDGE_CASE_PERMIT_DATES += [
    "3/7/2015 0:00",
    " 3/7/2015",
    "3/7/2015\n",
    "2/30/2015",
    "1/1/0000",
    "1/1/0001",
    "10/10/1582",
]
_EDGE_CASE_PERMIT_DATES += ["12/31/9999", "3/7/15", "not-issued", "pending", "42070 x"]
_EDGE_CASE_WELL_DATES = [
    None,
    "",
    "29-Feb-00",
    "29-FEB-68",
    "31-Feb-10",
    "1-jan-69",
    "01-Jan-70",
    "5-Xyz-85",
    "5-Jan-1985",
]
_EDGE_CASE_WELL_DATES += ["2010-06-01", " 5-Jan-85", "0-Jan-85", "9-Sep-55"]
_COMPANIES = [
    "Acme Oil",
    "ACME  OIL.",
    "Acme Oils",
    "Acne Oil",
    "Ltée Gaz",
    "Ltée Gaz",
    '"Q", Inc',
    "𝒜𝒜 Gas",
]
_COMPANIES += [
    "𝒜 Gas",
    "A",
    "B",
    "a b c",
    " padded ",
    "two\nlines",
    "back\\slash",
    "---",
    "",
    None,
    "N/A",
    "x" * 300,
]
_REMARKS = [
    "",
    None,
    "plain",
    'said "dry", then\nleft',
    "a\r\nb",
    "c\rd",
    "\n\n",
    '"',
    "ends in \\",
    "NULL",
    "é ≥ 3",
]
# Cluster centres for generated coordinates: typical locations, a pole, the antimeridian and the origin.
_FIELD_CENTRES = [(54.5, -115.5)] * 4 + [
    (55.0, -115.0),
    (-33.3, 18.4),
    (89.97, 0.0),
    (10.0, 179.99),
    (0.0, 0.0),
]
_EDGE_CASE_COORDINATES = [
    ("90", "10"),
    ("-90", "0"),
    ("10", "180"),
    ("10", "-180"),
    ("90.01", "0"),
    ("0", "-180.01"),
]
_EDGE_CASE_COORDINATES += [
    (None, "1"),
    ("1", None),
    ("", ""),
    ("0", "0"),
    ("-115.5", "54.5"),
    ("-50", "70"),
]
# Start of a daylight saving gap: the next hour does not exist in the affected time zones.
_START_TIME = datetime(2025, 3, 9, 2)


class _TestDataGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.04):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def number(self, low: float, high: float) -> str | None:
        return self.mostly(f"{self.uniform(low, high):.3f}", _EDGE_CASE_NUMBERS)

    def day(self, first_year: int, last_year: int) -> str | None:
        month = self.choice(["Jan", "FEB", "jun", "Dec"])
        return self.mostly(
            f"{self.choice([1, 15])}-{month}-{self.randint(first_year, last_year) % 100:02}",
            _EDGE_CASE_WELL_DATES,
        )

    def key(self, cardinality: int) -> str | None:
        return self.mostly(
            str(self.randrange(cardinality)),
            [None, "", "#N/A", "7", "7", "007", " 7", "b1", "B1"],
            0.15,
        )

    def moment(self) -> datetime:
        return _START_TIME + timedelta(
            days=self.choice([0, 1, 29, 30, 31, 60]),
            microseconds=self.choice([0, 0, 1, 999999]),
        )

    def place(self) -> dict:
        lat, lon = self.choice(_FIELD_CENTRES)
        stddev = self.choice([0, 0.02, 0.1, 0.5])
        lon = (
            self.uniform(-180, 180)
            if lat > 89
            else (self.gauss(lon, stddev) + 180) % 360 - 180
        )
        coordinates = self.mostly(
            (f"{min(self.gauss(lat, stddev), 90):.4f}", f"{lon:.4f}"),
            _EDGE_CASE_COORDINATES,
            0.1,
        )
        return dict(zip(("approx_lat", "approx_lon"), coordinates))

    def segment_values(self) -> dict:
        facility_id = self.randrange(400)
        permit_date = f"{self.choice(['1', '06', '12'])}/{self.choice([1, 15])}/{self.randint(1995, 2024)}"
        return self.place() | {
            "licence_number": self.mostly("L1", [None, "", " "]),
            "company_name": self.mostly("Acme Oil", _COMPANIES, 0.6),
            "segment_status": self.mostly("Operating", ["Abandoned", "", None], 0.2),
            "segment_from_facility": self.mostly(
                f"F{facility_id}", ["", None, "HUB"], 0.1
            ),
            "segment_to_facility": self.mostly(
                f"F{facility_id + 1}",
                ["", None, "HUB", f"F{facility_id}", f"F{facility_id - 2}"],
                0.3,
            ),
            "substance_1": self.choice(
                ["Sour Gas", " sour gas", "Crude Oil", "", None]
            ),
            "operating_environment": self.choice(
                ["Sour", "sour ", "Wet", "Dry", "", None]
            ),
            "pipe_material": self.choice(
                [
                    "Steel",
                    "Steel",
                    " STEEL",
                    "Steel\t",
                    "Composite",
                    "Unknown",
                    " ",
                    None,
                ]
            ),
            "segment_length": self.number(0, 9),
            "h2s_content": self.number(0, 2),
            "pipe_outside_diameter": self.mostly(
                self.choice(["60.3", "88.9", "114.3"]), _EDGE_CASE_NUMBERS
            ),
            "pipe_wall_thickness": self.number(3, 6),
            "pipe_max_operating_pressure": self.mostly(
                self.choice(["2000", "4960"]), _EDGE_CASE_NUMBERS
            ),
            "pipe_stress_level": self.number(0, 102),
            "last_occurrence_year": self.mostly("2019", _EDGE_CASE_NUMBERS, 0.2),
            "shape_length": self.mostly(self.number(0, 9000), _EDGE_CASE_NUMBERS, 0.2),
            "permit_approval_date": self.mostly(
                permit_date, _EDGE_CASE_PERMIT_DATES, 0.2
            ),
        }

    def well_values(self) -> dict:
        top_depth = self.choice([0, 50, 100, 150, 199.99, 200, 400, 9950])
        return self.place() | {
            "licensee_name": self.mostly("Acme Oil", _COMPANIES + ["Wells Only"], 0.6),
            "field_name": self.choice(["North", "", None]),
            "detection_date": self.day(1995, 2024),
            "report_date": self.day(2010, 2024),
            "final_drill_date": self.day(1946, 2005),
            "failure_type": self.choice(["Leak", "Parted", "collapse ", "", None]),
            "failure_cause": self.choice(["Wear", " wear", "Unknown", "", None]),
            "failure_top_depth_mkb": self.mostly(str(top_depth), _EDGE_CASE_NUMBERS),
            "failure_bottom_depth_mkb": self.mostly(
                f"{top_depth + self.choice([-1, 0, 10, 50, 250]):.2f}",
                _EDGE_CASE_NUMBERS,
            ),
            "remarks": self.choice(_REMARKS),
        }

    def positions(self, count: int) -> list[int]:
        """Return unique, shuffled sequence numbers: some consecutive, others drawn from the full bigint range."""
        sparse_values = [self.randint(-(2**63), 2**63 - 1) for _ in range(count // 2)]
        return self.sample(
            sparse_values + list(range(count - len(sparse_values))), count
        )

    def archive(self, header: list[str], rows: list[list]) -> list[dict]:
        file_names = ["b.csv", "B 100%+é.csv", "_a.csv"]
        header_formatters = [
            str.title,
            lambda name: f" {name.upper().replace('_', ' ')} ",
            str.lower,
            str.lower,
        ]
        records = [
            (name, csv_record(map(formatter, header)))
            for name, formatter in zip([*file_names, "bare.csv"], header_formatters)
        ]
        for row in rows:
            fields = self.mostly(
                row,
                [[], [" "], row[:3], row[:-1], [*row, ""], [*row, "x,y"], header],
                0.1,
            )
            file_name = self.choice(file_names)
            quoting = self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.2)
            records.append((file_name, csv_record(fields, quoting)))
        return [
            dict(record_seq=3 * i - 9, file_name=name, csv_text=text)
            for i, (name, text) in enumerate(records)
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write the six edge-case tables to a directory as Parquet."""
    generator = _TestDataGenerator(seed)
    segments = [
        make_segment(
            i,
            generator.key(2000),
            loaded_at=generator.moment(),
            **generator.segment_values(),
        )
        for i in generator.positions(900)
    ]
    wells = [
        make_well(
            i,
            generator.key(500),
            loaded_at=generator.moment(),
            **generator.well_values(),
        )
        for i in generator.positions(400)
    ]
    amendment_types = ["upsert"] * 6 + ["withdraw", "withdraw", "Upsert", None]
    amendments = [
        make_amendment(
            i,
            generator.key(60),
            generator.moment(),
            generator.choice(amendment_types),
            **generator.segment_values(),
        )
        for i in range(300)
    ]
    corrections = [
        make_correction(
            i,
            generator.key(500),
            generator.moment(),
            generator.number(0, 9),
            generator.number(9, 99),
        )
        for i in range(200)
    ]

    segment_fields = [
        [(row[name] or "").replace("\n", " ") for name in schemas.SEGMENT_COLUMNS]
        for row in segments[:400]
    ]
    well_snapshot = [
        row | generator.mostly({}, [{"remarks": "new"}, {"licence_number": "NEW"}], 0.2)
        for row in wells[20:]
    ]
    well_fields = [
        [row[name] for name in schemas.WELL_COLUMNS] for row in well_snapshot
    ]
    tables = {
        "segments_raw": segments,
        "well_failures_raw": wells,
        "segment_amendments": amendments + generator.sample(amendments, 30),
        "depth_corrections": corrections + generator.sample(corrections, 30),
        "segment_csv": generator.archive(list(schemas.SEGMENT_COLUMNS), segment_fields),
        "well_csv": generator.archive(
            list(schemas.WELL_CSV_HEADERS.values()), well_fields
        ),
    }
    for name, rows in tables.items():
        write_parquet(
            output_dir / f"{name}.parquet",
            _SCHEMAS[name],
            generator.sample(rows, len(rows)),
        )


def write_empty_tables(output_dir: Path) -> None:
    """Write the six tables with no rows other than the CSV header records."""
    headers = {
        "segment_csv": schemas.SEGMENT_COLUMNS,
        "well_csv": schemas.WELL_CSV_HEADERS.values(),
    }
    for name, schema in _SCHEMAS.items():
        rows = (
            _TestDataGenerator().archive(list(headers[name]), [])
            if name in headers
            else []
        )
        write_parquet(output_dir / f"{name}.parquet", schema, rows)
