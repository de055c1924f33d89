"""A small synthetic test dataset that combines every kind of data quality issue."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rootzone.sources.schemas import SCHEMAS

NAN = float("nan")
N_FILES = 3

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TIME = pa.timestamp("us")
_PROBES = dict.fromkeys(["vmc_10", "vmc_30", "vmc_50", "vmc_70"], _REAL)
_WEATHER = "avg_temp avg_humidity wind_speed wind_dir radiation dew_point_kpa precipitation".split()

_WINTER_DATES = [date(2008, 11, 25) + timedelta(days) for days in range(62)]
_SUMMER_DATES = [date(2010, 6, 20) + timedelta(days) for days in range(29)]
_GAUGES = ("north", "south")
_BAD_TIMES = [
    None,
    "",
    "n/a",
    "2010-06-31 10:00",
    "2010-06-25 24:00",
    "2010-6-25",
    "25/06/2010",
]


def tables() -> dict[str, pa.Table]:
    """Generate all twelve source tables deterministically."""
    rng = random.Random(7)
    return {
        **_make_pear_sites(),
        **_make_pear_records(rng),
        **_make_orange_tables(rng),
        **_make_csv_deliveries(rng),
    }


def parts(table: pa.Table) -> list[pa.Table]:
    """Shuffle the table's rows and split them into ``N_FILES`` parts."""
    shuffled_indices = random.Random(11).sample(range(table.num_rows), table.num_rows)
    return [
        table.take(pa.array(shuffled_indices[part::N_FILES], _LONG))
        for part in range(N_FILES)
    ]


def add_file(folder: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Append ``rows`` to a table as a new Parquet file with the declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table_folder = Path(folder, f"{table_name}.parquet")
    table_folder.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )
    pq.write_table(
        table, table_folder / f"added-{len(list(table_folder.iterdir()))}.parquet"
    )


def write(
    sources: dict[str, pa.Table], folder: Path, only_part: int | None = None
) -> None:
    """Write each table as a folder of Parquet part files, or write just ``only_part`` if given."""
    for name, table in sources.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for index, part in enumerate(parts(table)):
            if only_part in (None, index):
                pq.write_table(
                    part, folder / f"{name}.parquet" / f"part-{index}.parquet"
                )


def _table(rows, **column_types) -> pa.Table:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def _make_pear_sites() -> dict[str, pa.Table]:
    orchards = [
        (2, "Vergér", "loam", ["north"], (0.005, 1.7, 0.42, 0.11)),
        (10, None, "x" * 2_000, ["south", "gone", None], (0.011, NAN, 0.45, 0.15)),
        (11, "two gauges", "sand", ["north", "south"], (0.015, 1.4, 0.5, 0.06)),
        (12, "no gauge", None, None, None),
    ]
    plots = [
        (1, 2, [(2008, "DI", "RP"), (2009, "di ", None), None]),
        (2, 10, None),
        (3, 2, []),
        (4, 11, [(2008, "NI", "NRP")]),
        (5, 12, [(2008, "FI", "RP"), (2009, "FI", "RP"), (2009, "DI", "RP")]),
        (6, 2, [(None, "NI", "RP")]),
        (7, 2, [(2009, "NI", "RP")]),
        (8, 99, []),
        (9, None, []),
    ]
    sensors = [(p * 1000 + d, p, d) for p in range(1, 10) for d in (30, 60, 90)]
    sensors += [
        (1031, 1, 30),
        (1032, 1, 30),
        (2061, 2, 60),
        (1120, 1, 120),
        (1001, 1, None),
    ]
    sensors += [(1, None, 30), (2, 77, 30)]
    retention_curve_type = pa.struct(
        dict.fromkeys(["alpha", "n", "theta_s", "theta_r"], _REAL)
    )
    treatment_type = pa.struct(
        {
            "treatment_year": _INT,
            "irrigation_treatment": _TEXT,
            "pruning_treatment": _TEXT,
        }
    )
    return {
        "orchard": _table(
            orchards,
            orchard_id=_LONG,
            orchard_name=_TEXT,
            soil_text_0to30cm=_TEXT,
            station_ids=pa.list_(_TEXT),
            vg=retention_curve_type,
        ),
        "plot": _table(
            plots, plot_id=_LONG, orchard_id=_LONG, treatments=pa.list_(treatment_type)
        ),
        "field_sensor": _table(sensors, sensor_id=_LONG, plot_id=_LONG, depth_cm=_INT),
    }


def _make_pear_records(rng: random.Random) -> dict[str, pa.Table]:
    readings = []
    for sensor in [
        *_make_pear_sites()["field_sensor"]["sensor_id"].to_pylist(),
        404,
        None,
    ]:
        for index, day in enumerate(_WINTER_DATES):
            moisture = round(rng.uniform(-140, -20), 1)
            temperature = round(rng.uniform(2, 9), 1)
            plot = (sensor or 0) // 1000
            if (sensor, index) == (2030, 5) or (sensor == 2090 and index < 18):
                continue
            if (sensor == 1031 and index > 30) or (sensor == 1032 and index < 20):
                continue
            if (sensor, index) in ((3030, 3), (1031, 3)):
                moisture = -199.0
            if (
                sensor == 3060
                or (plot, index) in ((6, 50), (7, 10))
                or rng.random() < 0.02
            ):
                moisture = rng.choice([None, NAN])
            if (plot, index) == (7, 10) or rng.random() < 0.05:
                temperature = rng.choice([None, NAN])
            readings.append(
                (
                    sensor,
                    day,
                    None if sensor == 7090 else day.year,
                    moisture,
                    temperature,
                )
            )
    readings += [readings[0]] * 300 + [(1030, None, 2008, -50.0, 5.0)]

    station_rows = [
        ("region", None, "eto", 1.0),
        (None, datetime(2008, 12, 1), "precip", 9.0),
    ]
    for index, day in enumerate(_WINTER_DATES):
        timestamp = datetime.combine(day, time(index % 3))
        eto = NAN if index == 7 else rng.uniform(0, 25)
        if index > 0:
            station_rows.append(("region", timestamp, "eto", eto))
        for gauge in _GAUGES:
            station_rows.append(
                (gauge, timestamp, "precip", rng.choice([0.0, 0.0, 40.5, None]))
            )

    log_rows = [
        (None, datetime(2008, 12, 1), "swp", -1.0),
        (1, None, "irrigation", 3.0),
    ]
    for plot in range(1, 11):
        for day in _WINTER_DATES:
            timestamp = datetime.combine(day, time(13, 30))
            if rng.random() < 0.4:
                log_rows.append(
                    (
                        plot,
                        timestamp,
                        "swp",
                        rng.choice([NAN, *[rng.uniform(-2, 0)] * 9]),
                    )
                )
            if rng.random() < 0.2:
                log_rows.append(
                    (plot, timestamp, "irrigation", rng.choice([None, 0.0, 4.5, 12.0]))
                )
    log_rows += [(3, datetime(2009, 1, 9, 8), "irrigation", 2.0)] * 45
    log_rows += [
        (3, datetime(2009, 1, 9, 9), "swp", -value / 10) for value in range(12)
    ]
    return {
        "soil_moisture": _table(
            readings,
            sensor_id=_LONG,
            measurement_date=pa.date32(),
            measurement_year=_INT,
            soil_moisture=_REAL,
            soil_temp=_REAL,
        ),
        "station_daily": _table(
            station_rows,
            station_id=_TEXT,
            measurement_date=_TIME,
            kind=_TEXT,
            amount=_REAL,
        ),
        "plot_log": _table(
            log_rows, plot_id=_LONG, logged_at=_TIME, kind=_TEXT, amount=_REAL
        ),
    }


def _random_probe_values(rng: random.Random) -> list[float]:
    return [round(rng.uniform(15, 35), 2) for _ in _PROBES]


def _format_time_randomly(rng: random.Random, timestamp: datetime) -> str:
    formats = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M", " %m/%d/%Y %H:%M:%S.%f "]
    return timestamp.strftime(rng.choice(formats))


def _summer_timestamps(step_minutes: int) -> list[datetime]:
    start = datetime.combine(_SUMMER_DATES[0], time())
    return [
        start + timedelta(minutes=m)
        for m in range(0, len(_SUMMER_DATES) * 1440, step_minutes)
    ]


def _make_orange_tables(rng: random.Random) -> dict[str, pa.Table]:
    logger_intervals = {
        "3_2_0": 105,
        "1_1_1": 195,
        "1_2_1": 255,
        "2_3_1": 285,
        "é_1_10": 345,
        "lone": 900,
    }
    probe_rows = [
        (tree, _format_time_randomly(rng, timestamp), *_random_probe_values(rng))
        for tree, step_minutes in logger_intervals.items()
        for timestamp in _summer_timestamps(step_minutes)
    ]
    # Edge cases: a clock reset, a year boundary, and a time in the daylight saving gap.
    edge_case_times = [
        "2000-01-01",
        "2009-12-31 23:50",
        "2010-03-28 02:15:00.000001",
        *_BAD_TIMES,
    ]
    probe_rows += [
        ("1_1_1", text, *_random_probe_values(rng)) for text in edge_case_times
    ]
    probe_rows += [
        (tree, "2010-06-28 12:00", 20.0, 21.0, 22.0, 23.0)
        for tree in (None, "3_2_0 ", "")
    ]
    probe_rows += [
        ("1_2_1", "2010-06-28 09:00", 20.0, invalid, 22.0, 23.0)
        for invalid in (-1.0, None, NAN)
    ]
    probe_rows += [("ancient_9", "0001-01-01 00:10", 1.0, 2.0, 3.0, 4.0)]
    probe_rows += [("3_2_0", "2010-06-29 12:10", 18.0, 19.0, 20.0, 21.0)] * 60

    def random_weather_values() -> list[float | None]:
        return [
            rng.choice([None, NAN, *[round(rng.uniform(0, 40), 1)] * 30])
            for _ in _WEATHER
        ]

    weather_rows = [
        (_format_time_randomly(rng, timestamp), field, *random_weather_values())
        for field in ("0", "1", "2")
        for timestamp in _summer_timestamps(30)
        if timestamp.date() != date(2010, 7, 5) and rng.random() < 0.8
    ]
    weather_rows += [
        ("2010-06-29 12:00:00.003", "0", *random_weather_values()) for _ in range(14)
    ]
    weather_rows += [
        (text, "1", *random_weather_values())
        for text in ("2010-06-26 10:29:59.997", *_BAD_TIMES)
    ]
    weather_rows += [
        ("2010-06-26 10:00", None, *random_weather_values()),
        ("2010-03-28 02:30", "1", *random_weather_values()),
    ]
    weather_rows_with_ids = [
        (112_000 + index, None, *row) for index, row in enumerate(weather_rows)
    ]

    daily_rows = [
        (day.isoformat(), field, *random_weather_values()[:3])
        for field in ("0", "1", "2", None)
        for day in _SUMMER_DATES
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    daily_rows += [(text, "1", 1.0, 2.0, 3.0) for text in _BAD_TIMES]

    tree_treatments = [
        *dict.fromkeys(logger_intervals, "3").items(),
        ("3_2_0", "1"),
        ("4_1_2", "3"),
    ]
    labels = [
        (
            day.strftime(rng.choice(["%Y-%m-%d", "%m/%d/%Y 13:00"])),
            tree,
            value,
            treatment,
        )
        for tree, treatment in tree_treatments
        for day in _SUMMER_DATES[7:-1]
        for value in [round(rng.uniform(-2.2, -0.4), 2)] * rng.choice([0, 1, 1, 2])
    ]
    labels += [("2010-07-03", "1_1_1", -value / 8, "3") for value in range(4, 18)]
    labels += [("2010-06-21", "1_1_1", value, "3") for value in (-2.01, None, NAN)]
    labels += [("2010-07-08", "1_1_1", zero, "3") for zero in (0.0, -0.0)]
    labels += [("2010-06-30", "1_2_1", -1.0, "3.0"), ("2010-06-30", None, -1.0, "3")]
    labels += [("2010-06-30", "1_2_1", -1.0, None), ("2010-06-31", "1_2_1", -1.0, "3")]

    trees = [
        ("3_2_0", "3"),
        ("1_1_1", "1"),
        ("1_2_1", "1"),
        ("2_3_1", None),
        ("4_1_2", "4"),
    ]
    return {
        "vol_water_content": _table(
            [(index**2, *row) for index, row in enumerate(probe_rows)],
            id=_LONG,
            tree_id=_TEXT,
            datetime=_TEXT,
            **_PROBES,
        ),
        "halfhourly_meteo": _table(
            weather_rows_with_ids,
            id=_LONG,
            date=_TEXT,
            datetime=_TEXT,
            field_id=_TEXT,
            **dict.fromkeys(_WEATHER, _REAL),
        ),
        "daily_meteo": _table(
            daily_rows,
            date=_TEXT,
            field_id=_TEXT,
            temp=_REAL,
            precip_mm=_REAL,
            eto_mm=_REAL,
        ),
        "tree_swp": _table(
            labels, date=_TEXT, tree_id=_TEXT, avg_swp=_REAL, treatment=_TEXT
        ),
        "trees": _table(trees, tree_id=_TEXT, plot_id=_TEXT),
    }


def _make_csv_deliveries(rng: random.Random) -> dict[str, pa.Table]:
    header = "tree_id,datetime,treatment,vmc_10,vmc_30,vmc_50,vmc_70"
    valid_lines = [
        ",".join(
            map(
                str,
                [
                    "4_1_2",
                    timestamp,
                    rng.choice(["3", "3.0", ""]),
                    *_random_probe_values(rng),
                ],
            )
        )
        for timestamp in _summer_timestamps(40)
    ]
    edge_case_lines = [
        '\ufeff,"datetime",remark,tree_id,vmc_30,vmc_10,vmc_10,treatment',
        '0,2010-06-27 12:00,"wet, ""very""",5_1_2, 2.5e1 ,-1,99,',
        '1,"06/27/2010 12:00",,"5,""x""_2",NaN,.5,99,1.9',
        "",
        '2,2010-06-27 13:00,"never closed,5_1_2,1,2,3,1',
        '3,2010-06-27 14:00,5" pipe,5_1_2,1e999,1d,3,ERR',
        "4,2010-06-27 15:00,,5_1_2,1,2,3,1,one too many",
        "5,2010-06-27 16:00,,5_1_2",
        "6,2010-06-27 17:00,,,1,2,3,1",
        "7,2010-06-29 12:10,,3_2_0,1,2,3,1",
        "8,2010-06-30 23:59,,4_1_2,1,2,3,10",
        "9,2010-06-30 23:59,,4_1_2,1,2,3,3",
        ",datetime,remark,tree_id,vmc_30,vmc_10,vmc_10,treatment",
        " ",
    ]
    irrigation_header = "field_id,plot_id,treatment,date,irr_mm"
    irrigation_lines = [
        f"{field},{plot},{treatment},{day},{rng.choice(['2.5', ' 4 ', 'NA', '7.25'])}"
        for field, plot, treatment in [
            ("0", "3", "1"),
            ("1", "1", "3"),
            ("2", "4", "3"),
        ]
        for day in _SUMMER_DATES
        if rng.random() < 0.5
    ]
    irrigation_lines += ["1,1,3,2010-07-03,1.5"] * 25 + [
        "1,1,3,07/03/2010 06:00,3",
        "1,,3,2010-07-04,9",
    ]
    irrigation_lines += ["1, 1,3,2010-07-04,9", "1,1,3,someday,9"]
    early_delivery = datetime(2010, 6, 30)
    late_delivery = datetime(2010, 9, 1)
    files = [
        ("probes/regular.csv", late_delivery, "\n".join([header, *valid_lines])),
        ("probes/mangled.csv", early_delivery, "\r\n".join(edge_case_lines) + "\r\n"),
        (
            "probes/Mangled again.csv",
            early_delivery,
            "\r\n".join(edge_case_lines) + "\r\n",
        ),
        (
            "probes/revised.csv",
            late_delivery,
            f"{header}\n5_1_2,2010-06-27 12:00,,1,2,3,4\n",
        ),
        ("probes/empty.csv", late_delivery, ""),
        ("probes/header.csv", early_delivery, header),
        (
            "irrigation/all.csv",
            late_delivery,
            "\n".join([irrigation_header, *irrigation_lines]),
        ),
        ("irrigation/empty.csv", early_delivery, ""),
        ("notes/other.csv", early_delivery, f"{header}\n9_9_9,2010-06-27,1,1,2,3,4"),
    ]
    return {
        "csv_files": _table(files, file_name=_TEXT, delivered_at=_TIME, content=_TEXT)
    }
