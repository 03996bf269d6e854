"""The standard data lake layout under a single root directory."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Storage paths for each pipeline stage. Every job also accepts these paths individually."""

    root: str

    def path(self, *segments: str) -> str:
        return "/".join([self.root.rstrip("/"), *segments])

    def checkpoint(self, stream_name: str) -> str:
        return self.path("checkpoints", stream_name)

    @property
    def responses(self) -> str:
        return self.path("responses")

    @property
    def watchlist(self) -> str:
        return self.path("watchlist")

    @property
    def topic(self) -> str:
        return self.path("topic")

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")

    @property
    def warehouse(self) -> str:
        return self.path("warehouse")
