SELECT unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
    unnest([count(a), avg(a), stddev_samp(a), min(a), quantile_cont(a, 0.25), median(a), quantile_cont(a, 0.75), max(a)])
        AS amount,
    unnest([count(t), avg(t), NULL, min(t), quantile_cont(t, 0.25), median(t), quantile_cont(t, 0.75), max(t)])
        AS tx_seconds
FROM (SELECT amount::DOUBLE AS a, epoch_us(tx_timestamp) / 1e6 AS t FROM card_transactions)
