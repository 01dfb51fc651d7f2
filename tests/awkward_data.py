"""Generate small raw tables with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed text. Values are sampled from short
lists to produce duplicate keys, tied dates and dates on a cutoff. One trial ID is a hot key.
"""

import random
from datetime import date, datetime, timedelta

from trialtide.protocol import ARTICLE, PREPRINT, REGISTRY_SUMMARY

HOT_TRIAL = "NCT000"
SNAPSHOTS = (date(2020, 11, 9), date(2020, 12, 21), date(2021, 2, 15))

PREFIXES = (
    ("NCT", "ClinicalTrials", 1),
    ("EUCTR", "EudraCT", 2),
    ("ChiCTR", "ChiCTR", 5),
    ("CTRI/", "CTRI", 7),
    ("A.(", "Punctuated", 7),
    ("JPRN", "JPRN", None),
    ("JPRN-UMIN", "UMIN-CTR", 21),
)
TEXTS = (
    "plain",
    'a "quoted", word',
    "two\nlines",
    "carriage\r\nreturn",
    " padded ",
    "back\\slash\\",
    "NA",
    "",
    "Ünï 臨床 😀",
    '"' * 3 + "x," * 4000,
)
PUB_TYPES = (
    *(ARTICLE, PREPRINT, REGISTRY_SUMMARY) * 3,
    "interim_results_preprint",
    "other",
    "Other",
    "conference_abstract",
)
DAYS = (
    *(date(2020, 2, 1) + timedelta(days=10 * step) for step in range(16)),
    date(2020, 7, 1),
    date(2020, 8, 15),
    date(2020, 8, 16),
    date(2020, 10, 1),
    date(2020, 10, 2),
)


class _RawTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        prefixes = (
            "NCT",
            "NCT",
            "ChiCTR",
            "CTRI/",
            "JPRN-",
            "JPRN-UMIN",
            "A.(",
            "XREG",
        )
        self.numbers = [f"{prefixes[n % len(prefixes)]}{n:03d}" for n in range(500)]
        for n in range(20):
            base_id = f"2020-0{n:05d}-11"
            self.numbers += [
                base_id,
                f"EUCTR{base_id}",
                f"EUCTR{base_id}-DE",
                f"EUCTR{base_id}-FR",
            ]
        self.numbers += ["", " NCT001", "nct001", "euctr2020-000001-11-de", "None"]
        self.dois = [f"10.5555/{n}x" for n in range(150)]
        self.dois += ["10.5555/1X", " 10.5555/2x ", "", " ", *["10.5555/void.0001"] * 9]

    def one(self, values, missing=0.08):
        return None if self.random.random() < missing else self.random.choice(values)

    def number(self, missing=0.04, hot=0.0):
        return (
            HOT_TRIAL if self.random.random() < hot else self.one(self.numbers, missing)
        )

    def ordinals(self, count):
        return self.random.sample(range(-50, 50 * count), count)

    def trial(self, row_no):
        id_list = "; ".join(
            self.number(0, hot=0.4) for _ in range(self.random.randint(1, 7))
        )
        titles = [f"Drug {n} in Town" for n in range(60)]
        titles += [
            "DRUG 1 -- in town.",
            "Cancelled drug",
            "Retracted due to x",
            "Émile",
            "?!",
            *TEXTS,
        ]
        return {
            "row_no": row_no,
            "trialid": self.number(),
            "source_register": self.one(["ClinicalTrials", "EU Register", "Other"]),
            "date_registration": self.one(
                [date(2019, 12, 31), date(2020, 1, 1), *DAYS], 0.03
            ),
            "study_type": self.one(
                ["Interventional"] * 12 + ["Prevention", "prevention"], 0.03
            ),
            "public_title": self.one(titles, 0.03),
            "recruitment_status": self.one(["Recruiting"] * 15 + ["Withdrawn"]),
            "cross_registrations": self.one(
                ["None"] * 25 + [id_list, id_list + "; ", self.number()]
            ),
            "target_enrollment": self.one(
                ["10", "25", " 7 ", "1,200", "1e2", "-3", "2.5", "NaN", ""]
            ),
            "phase": self.one(["Phase 2", "Phase 3", "phase 3", "Ω"]),
            "countries": self.one(
                ["Aland", "Bland"] * 9
                + [
                    "Aland, Bland",
                    "Aland,Aland, ",
                    "No Country Given",
                    ",",
                    "",
                    "Éland",
                ]
            ),
            "retrospective_registration": self.one([True, False]),
        }

    def scrape(self, scrape_no):
        scraped_at = datetime(2020, 7, 1) + timedelta(
            hours=12 * self.random.randint(-9, 9)
        )
        return {
            "scrape_no": scrape_no,
            "trial_id": self.number(hot=0.1),
            "trial_status": self.one(["Completed"] * 15 + ["Withdrawn"]),
            "pcd": self.one(DAYS),
            "scd": self.one(DAYS),
            "relevant_comp_date": self.one([DAYS[3]] * 15 + list(DAYS)),
            "tabular_results": self.one([0, 0, 0, 1, 2]),
            "potential_other_results": self.one([0, 0, 1]),
            "scraped_at": self.one([scraped_at]),
        }

    def review(self, row_no):
        row = {
            "row_no": row_no,
            "snapshot_date": self.one([*SNAPSHOTS, *SNAPSHOTS[-1:] * 4], 0),
            "trialid": self.number(),
            "source_register": self.one(["ClinicalTrials", "EU Register"]),
            "clinical_trial": self.one([True] * 15 + [False], 0.03),
            "covid": self.one([True] * 15 + [False], 0.03),
            "withdrawn": self.one([False] * 15 + [True], 0.03),
            "scd": self.one(DAYS),
            "rcd": self.one(DAYS, 0.4),
            "comments": self.one(TEXTS),
        }
        for slot in (1, 2, 3):
            row[f"cross_reg_{slot}"] = self.number(missing=0.93)
            row[f"cross_reg_registry_{slot}"] = self.one(["EudraCT"], 0.9)
            row[f"cross_reg_source_{slot}"] = self.one(["keywords"], 0.6)
        return row

    def publication(self, row_no):
        return {
            "row_no": row_no,
            "doi": self.one(self.dois, 0.15),
            "pmid": self.one(range(900), 0.5),
            "cord_id": self.one(["", *map(str, range(200))], 0.8),
            "url": self.one(
                ["https://journal.example/a", "https://preprints.example/b"]
            ),
            "pub_type": self.one(PUB_TYPES),
            "date_completion": self.one(DAYS, 0.8),
        }

    def finding(self, row_no):
        return self.publication(row_no) | {
            "snapshot_date": self.one([*SNAPSHOTS, *SNAPSHOTS[-1:] * 4], 0),
            "trialid": self.number(hot=0.2),
            "search_type": self.one(["trn", "keywords"]),
            "search_engine": self.one(["web", "index"], 0.4),
            "date_publication": self.one(DAYS[5:]),
            "comments": self.one(TEXTS),
        }

    def verified(self, row_no):
        dates = [
            "2020-05-17",
            "2020-05",
            "2020",
            "2020-02-30",
            "2020-5-1",
            "spring",
            "2020-05-17 ",
        ]
        return self.publication(row_no) | {
            "doi": self.one([*self.dois, *(f"10.5555/new{n}" for n in range(150))]),
            "snapshot_date": self.one(
                [SNAPSHOTS[0], SNAPSHOTS[-1] - timedelta(days=90)], 0
            ),
            "title": self.one(
                [f"Results of drug {n} in Town" for n in range(60)] + list(TEXTS)
            ),
            "date_publication": self.one(dates),
            "trn_1": self.number(missing=0.6),
            "trn_2": self.number(missing=0.9),
        }

    def record(self, field_choices):
        fields = []
        for values in field_choices:
            value = self.one(values, 0.1) or self.one(["", "NA", '"NA"', '" "'], 0)
            should_quote = value in values and (
                set(value) & set(',"\r\n') or self.one([0, 0, 1])
            )
            fields.append(
                '"{}"'.format(value.replace('"', '""')) if should_quote else value
            )
        text = ",".join(fields)
        return self.one(
            [text] * 25 + [text + ",", text + ',"open', ' "a"' + text, "a,b", ""], 0
        )

    def result_records(self):
        dates = ["2020-05-17"] * 9 + ["\t2020-06-01 ", "2020-13-01", "2020-05"]
        pmids = ["12"] * 9 + ["-1", "1" * 19, "٣"]
        fields = [
            self.numbers[:9],
            *[TEXTS[:9]] * 4,
            pmids,
            TEXTS[:2],
            TEXTS[:2],
            dates,
            dates,
            TEXTS,
        ]
        records_per_file = {
            ("one", "2020-10-01_manual-results.csv"): 30,
            ("one", "2020-11-01_manual-results.csv.bak"): 60,
            ("one", "draft_2021_manual-results.csv"): 9,
            ("two", "2020-10-01_manual-resultsXcsv"): 9,
            ("three", "2020-10-01_manual-results.csv"): 1,
        }
        return [
            {
                "folder": folder,
                "file_name": name,
                "record_no": i,
                "csv_text": self.record(fields),
            }
            for (folder, name), n_records in records_per_file.items()
            for i in range(1, n_records + 1)
        ]

    def form_records(self):
        timestamps = [
            "2020-10-06 09:00:13",
            "2020-11-06 23:59:59",
            "2021-01-02 00:00:00",
        ]
        columns = {
            "StartDate": timestamps,
            " End  Date": [*timestamps, "2020-10-06 24:00:00", "2020-10-06"],
            "Progress": ["100"] * 6 + ["100.0", "-5"],
            "FINISHED": ["True", "TRUE", "true", "false"],
            "Searcher": ["ann", "bo", "cy", "Cy"],
            "Trial ID": self.numbers[:6],
            "Results found?": ["Yes", "No", "yes"],
            "Notes": TEXTS,
            '"notes, "': ["1", "0"],
            "NA": ["2020-01-31"],
            "??": [""],
        }
        layouts = {
            "a.csv": list(columns),
            "b.csv": list(columns)[:0:-1],
            "c.csv": list(columns),
        }
        rows = [
            {
                "file_name": name,
                "record_no": i,
                "csv_text": self.record(map(columns.get, header)),
            }
            for name, header in layouts.items()
            for i in (1, *range(3, 70))
        ]
        headers = {
            "a.csv": layouts["a.csv"],
            "b.csv": layouts["b.csv"],
            "c.csv": ['"'],
            "d.csv": "x",
        }
        return rows + [
            {"file_name": name, "record_no": 2, "csv_text": ",".join(header)}
            for name, header in headers.items()
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    generator = _RawTableGenerator(seed)
    trials = [generator.trial(row_no) for row_no in generator.ordinals(900)]
    scrapes = [generator.scrape(scrape_no) for scrape_no in generator.ordinals(1800)]
    return {
        "ictrp_trials": trials
        + [row | {"row_no": 10**15 + n} for n, row in enumerate(trials[:9])],
        "registry_scrapes": scrapes + scrapes[:60],
        "manual_trials": [
            generator.review(row_no) for row_no in generator.ordinals(2200)
        ],
        "manual_results": [
            generator.finding(row_no) for row_no in generator.ordinals(1600)
        ],
        "verified_results": [
            generator.verified(row_no) for row_no in generator.ordinals(200)
        ],
        "result_csv_records": generator.result_records(),
        "survey_csv_records": generator.form_records(),
        "registry_prefixes": [
            dict(zip(("trn_prefix", "registry", "preference"), p)) for p in PREFIXES
        ],
    }
