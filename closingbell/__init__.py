"""closingbell: end-of-day stock exchange analytics on Spark.

Turns an exchange's raw daily reports (prices, market caps, P/E ratios,
gainers/losers, 52-week highs and lows) into analysis-ready tables: a
universe of the largest stocks with moving averages, index tables and return
matrices, market breadth, sector views and volatility rankings, built in full
or kept current from daily landings in batch or Structured Streaming.
"""
