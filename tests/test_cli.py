from quarry import cli


def test_job_listing_has_batch_and_stream_jobs(capsys):
    names = cli.jobs()
    for job in ["access_log_report", "similar_items", "stream_hourly_traffic",
                "account_latest_merge", "merged_file_ranking"]:
        assert job in names
    assert "fitted_model" not in names
    assert cli.main(["--list"]) == 0
    assert "access_log_report" in capsys.readouterr().out
