"""Written tables go to fresh folders below the session's checkpoint directory."""

from reeltrack.session import checkpoint_root, new_state_dir


def test_state_dirs_live_below_the_checkpoint_dir(spark):
    root = checkpoint_root(spark).rstrip("/")
    a, b = new_state_dir(spark, "x"), new_state_dir(spark, "x")
    assert a.startswith(root + "/reeltrack/x-") and b.startswith(root + "/reeltrack/x-")
    assert a != b
