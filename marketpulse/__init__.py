"""marketpulse: Spark-native analytics for market chatter and daily prices.

Forum posts arrive as framed binary messages on a topic; they are decoded, typed,
deduplicated to their latest version, tagged with the listed ticker symbols they
mention and scored for sentiment. Daily price bars are validated, filled to a
business-day calendar and turned into technical indicators. Profile responses are
routed, cleaned and merged into stock and ETF profile tables. Every step is a
``DataFrame -> DataFrame`` function so that Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
