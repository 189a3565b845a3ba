from larder.cli import discover_jobs, main

main(available=discover_jobs(["larder.llm.jobs"]))
