SELECT day, revenue FROM daily
