from hypothesis import HealthCheck, settings

# Generate examples deterministically, and disable timing checks so that tests do not fail on slow machines.
settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")
