from gridshare.cli import discover_jobs, main
from gridshare.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
