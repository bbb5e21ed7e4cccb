SELECT unnest(['car', 'transit', 'upgrade']) AS scenario
