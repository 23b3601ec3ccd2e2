"""Extract ids from video site URLs and build URLs from ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.text import first_match

DOMAIN_SETTING = "spark.dayloom.videoDomain"


@dataclass(frozen=True)
class VideoSite:
    """URL builder for the video site at ``domain``. A null id produces a null URL."""

    domain: str = "video.example"

    @classmethod
    def of(cls, spark: SparkSession) -> VideoSite:
        """The site that the session's ``spark.dayloom.videoDomain`` names."""
        return cls(spark.conf.get(DOMAIN_SETTING, cls.domain))

    def is_channel_url(self, url: Column) -> Column:
        return url.contains(f"{self.domain}/channel")

    def content_url(self, content_id: Column | str) -> Column:
        return F.concat(F.lit(f"https://www.{self.domain}/watch?v="), content_id)

    def channel_url(self, channel_id: Column | str) -> Column:
        return F.concat(F.lit(f"https://www.{self.domain}/channel/"), channel_id)

    def thumbnail_url(self, content_id: Column | str) -> Column:
        base_url = F.lit(f"https://img.{self.domain}/vi/")
        return F.concat(base_url, content_id, F.lit("/maxresdefault.jpg"))


def extract_content_id(url: Column | str) -> Column:
    """Extract the video, playlist or post id from a URL."""
    return first_match(url, "(?:v=|list=|/post/)([^&]*)")


def extract_channel_id(url: Column | str) -> Column:
    """Extract the channel id from a URL."""
    return first_match(url, r"(?s)channel/(.*?)(?:&|channel/|\z)")
