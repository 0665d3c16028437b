"""Command-line entry points, one per pipeline step.

    python -m ledgerline.cli extract   --input_path RAW   --output_path STAGE1 [--config_path SPEC]
    python -m ledgerline.cli transform --input_path STAGE1 --output_path STAGE2 [--config_path SPEC]
    python -m ledgerline.cli load      --input_path STAGE2 --output_path OUT    [--config_path SPEC]
    python -m ledgerline.cli default   --input_path RAW --output_path PUBLISH_ROOT --stage_root STAGES
                                       [--run_time 2025-04-30T12:00:01] [--resume]
    python -m ledgerline.cli spec      --config_path SPEC [--stage_root STAGES]

Each step reads its input stage and writes its output stage, so steps can be
scheduled separately.  With ``--config_path`` the spec's formats and steps
apply; it is validated before anything is read or written.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from ledgerline.plans import pipelines
from ledgerline.plans.spec import JobSpec
from ledgerline.plans.udfs import ship_package
from ledgerline.session import build_session


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="ledgerline")
    parser.add_argument("step", choices=["extract", "transform", "load", "default", "spec"])
    parser.add_argument("--input_path")
    parser.add_argument("--output_path")
    parser.add_argument("--config_path")
    parser.add_argument("--package", help="folder or .zip of the user functions that the spec names")
    parser.add_argument("--quarantine_path", help="where extract puts CSV records that do not match their header, instead of failing")
    parser.add_argument("--stage_root")
    parser.add_argument("--run_time")
    parser.add_argument("--resume", action="store_true")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    if args.step == "spec":
        if not args.config_path:
            parser.error("spec needs --config_path")
    else:
        # A spec says where its source and destination are.
        from_spec = {"extract": "input_path", "load": "output_path"}.get(args.step) if args.config_path else None
        missing = [f"--{p}" for p in ("input_path", "output_path") if p != from_spec and not getattr(args, p)]
        if missing:
            parser.error(f"{args.step} needs {' and '.join(missing)}")

    spark = build_session(args.master)
    if args.package:
        ship_package(spark, args.package)
    spec = JobSpec.from_path(spark, args.config_path) if args.config_path else None
    if spec is not None:
        pipelines.check_spec_runnable(spark, spec)
    if args.step == "spec":
        return pipelines.run_spec(spark, spec, stage_root=args.stage_root)
    if args.step == "default":
        if not args.stage_root:
            parser.error("default needs --stage_root")
        run_time = datetime.fromisoformat(args.run_time) if args.run_time else None
        result = pipelines.run_default(spark, args.input_path, args.output_path,
                                       stage_root=args.stage_root, run_time=run_time,
                                       resume=args.resume)
        return result.published
    if args.step == "extract":
        return pipelines.extract_step(spark, args.input_path or spec.source_location, args.output_path, spec,
                                      quarantine_path=args.quarantine_path)
    step = {"transform": pipelines.transform_step,
            "load": pipelines.load_step}[args.step]
    return step(spark, args.input_path, args.output_path or spec.destination_location, spec)


if __name__ == "__main__":
    print(main())
