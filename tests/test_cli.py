from claimrate.__main__ import main


def test_train_then_score_from_the_command_line(spark, small_dir, tmp_path, capsys):
    models = str(tmp_path / "models")
    main(["train", small_dir, "--model-path", models])
    main(["score", small_dir, "--model-path", models, "--output", str(tmp_path / "scored")])
    out = capsys.readouterr().out
    assert "n_read" in out and "scored" in out
    assert spark.read.parquet(str(tmp_path / "scored")).count() == spark.read.parquet(
        f"{small_dir}/policy_records.parquet"
    ).count()
