"""Test CLI job registration and argument parsing."""

import json
from datetime import datetime

from macropanel import cli
from macropanel.plans.catalogue import JOBS
from macropanel.sources.schemas import FX_DAILY, REGISTRY


def test_every_job_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(["kpi_snapshot", "in", "--year", "2021"]).year == 2021
    assert parse(["wide_matrix", "in", "--countries", "A", "B c"]).countries == [
        "A",
        "B c",
    ]
    args = parse(["indicator_panel_as_of", "in", "--cut-off", "2024-02-03"])
    assert args.cut_off == datetime(2024, 2, 3)
