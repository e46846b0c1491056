"""DataFrame plans for the monthly loyalty report: country rules, sales KPIs and household retention."""
